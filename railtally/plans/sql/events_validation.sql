-- uses: events_validate_repair, ridership_months
WITH checked AS (
    SELECT line_id, period, row_no, event_id, v.validation_status AS verdict
    FROM events_validate_repair v JOIN city_events USING (line_id, period, row_no)
)
SELECT line_id, period,
       CASE WHEN bool_or(verdict = 'INVALID') THEN 'FAIL' WHEN bool_or(verdict = 'WARNING') THEN 'WARNING' ELSE 'PASS' END AS status,
       count(row_no) AS total_events, count(*) FILTER (verdict = 'VALID') AS valid_events,
       count(*) FILTER (verdict = 'WARNING') AS warning_events, count(*) FILTER (verdict = 'INVALID') AS invalid_events,
       coalesce(list(event_id ORDER BY row_no) FILTER (verdict = 'INVALID'), []) AS invalid_ids,
       coalesce(list(event_id ORDER BY row_no) FILTER (verdict = 'WARNING'), []) AS warning_ids
FROM checked FULL JOIN ridership_months USING (line_id, period)
GROUP BY line_id, period
