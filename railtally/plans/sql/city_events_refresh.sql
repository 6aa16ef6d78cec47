-- uses: calendar_sizes, city_events=refreshed_calendars, events_validate_repair
WITH afterwards AS (
    SELECT line_id, period, count(*) AS total, count(*) FILTER (validation_status <> 'INVALID') AS usable
    FROM events_validate_repair GROUP BY ALL
), fetched AS (
    SELECT DISTINCT line_id, period, true AS rebuilt FROM event_responses SEMI JOIN rail_lines USING (line_id)
)
SELECT line_id, period, CASE WHEN row_count IS NULL THEN 'added' WHEN rebuilt THEN 'replaced' ELSE 'kept' END AS action,
       coalesce(row_count, 0) AS previous_events, coalesce(total, 0) AS total_events, coalesce(usable, 0) AS usable_events
FROM calendar_sizes FULL JOIN afterwards USING (line_id, period) LEFT JOIN fetched USING (line_id, period)
