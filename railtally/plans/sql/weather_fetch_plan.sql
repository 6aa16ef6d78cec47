-- uses: ridership_months, ridership_file_selection, usable_weather_responses
WITH unmet AS (
    (SELECT line_id, period FROM ridership_months UNION SELECT line_id, period FROM ridership_file_selection WHERE candidate)
    EXCEPT SELECT line_id, period FROM weather_days
    EXCEPT SELECT line_id, period FROM usable_weather_responses
)
SELECT line_id, period, latitude, longitude, (period || '-01')::DATE AS start_date, last_day(start_date) AS end_date,
       (SELECT count(*) FROM weather_responses r WHERE r.line_id = u.line_id AND r.period = u.period) AS failed_attempts
FROM unmet u JOIN rail_lines USING (line_id)
