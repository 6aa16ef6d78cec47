-- uses: weather_row_issues, ridership_months
WITH counted AS (
    SELECT line_id, period, day(last_day((period || '-01')::DATE))::INT AS expected_days,
           count(DISTINCT row_no) AS total_days, count(row_no) FILTER (measure IS NULL) AS valid_days, count(measure) AS failures
    FROM weather_days LEFT JOIN weather_row_issues USING (line_id, period, row_no) FULL JOIN ridership_months USING (line_id, period)
    GROUP BY line_id, period
)
SELECT line_id, period,
       CASE WHEN valid_days = 0 THEN 'FAIL' WHEN valid_days < expected_days THEN 'WARNING'
            WHEN total_days <> expected_days THEN 'FAIL' ELSE 'PASS' END AS status,
       expected_days, total_days, valid_days, failures + (total_days <> expected_days)::INT AS error_count
FROM counted
