-- uses: counts, day_types
WITH listed AS (
    SELECT * FROM counts JOIN stations USING (line_id, station_name) JOIN day_types USING (service_date)
), grid AS (
    SELECT station_id, day_type, count(DISTINCT service_date) AS day_count, unnest(range(24))::INT AS hour_of_day
    FROM listed GROUP BY station_id, day_type
)
SELECT station_id, day_type, hour_of_day, day_count,
       coalesce(sum(rides), 0) / day_count AS mean_rides, coalesce(sum(alights), 0) / day_count AS mean_alights
FROM grid LEFT JOIN listed USING (station_id, day_type, hour_of_day)
GROUP BY station_id, day_type, hour_of_day, day_count
