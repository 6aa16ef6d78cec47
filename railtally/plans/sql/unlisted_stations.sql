SELECT line_id, station_name, count(*) AS row_count, sum(riders)::BIGINT AS riders,
       count(DISTINCT service_date) AS day_count, min(service_date) AS first_date, max(service_date) AS last_date
FROM hourly_counts ANTI JOIN stations USING (line_id, station_name)
GROUP BY line_id, station_name
