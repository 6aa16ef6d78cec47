-- uses: weather_ingest
WITH filled AS (
    SELECT w.*, if(EXISTS (SELECT 1 FROM weather_ingest WHERE line_id = w.line_id AND period = w.period), 'hit', 'kept') AS action
    FROM weather_days w
    UNION ALL BY NAME
    SELECT *, 'added' AS action FROM weather_ingest ANTI JOIN weather_days USING (line_id, period)
)
SELECT line_id, period, action, count(*) AS row_count, min(weather_date) AS first_date, max(weather_date) AS last_date,
       sum(precipitation_sum::DECIMAL(18, 1))::DOUBLE AS total_precipitation
FROM filled
GROUP BY ALL
