-- uses: events_ingest
SELECT * FROM events_ingest
UNION ALL BY NAME
SELECT * FROM city_events ANTI JOIN (SELECT * FROM event_responses SEMI JOIN rail_lines USING (line_id)) USING (line_id, period)
