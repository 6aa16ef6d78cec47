-- uses: station_days
WITH marked AS (
    SELECT *, max(service_date) OVER (PARTITION BY line_id) - service_date < 14 AS held_out FROM station_days
)
SELECT station_id, service_date, total_count AS actual,
       avg(total_count) FILTER (NOT held_out) OVER (PARTITION BY station_id, day_type = '평일') AS naive
FROM marked JOIN stations USING (line_id, station_name)
QUALIFY held_out AND naive IS NOT NULL
