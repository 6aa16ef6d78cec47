-- uses: ridership_normalize
WITH stored AS (
    SELECT line_id, strftime(service_date, '%Y-%m') AS period, count(*) AS row_count,
           count(DISTINCT service_date) AS day_count, sum(riders)::BIGINT AS riders
    FROM hourly_counts GROUP BY ALL
), delivered AS (
    SELECT line_id, period, count(*) AS row_count, count(DISTINCT service_date) AS day_count, sum(riders)::BIGINT AS riders
    FROM ridership_normalize GROUP BY ALL
)
SELECT line_id, period, CASE WHEN d.riders IS NULL THEN 'kept' WHEN s.riders IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(d.row_count, s.row_count) AS row_count, coalesce(d.day_count, s.day_count) AS day_count,
       coalesce(d.riders, s.riders) AS riders, s.riders AS previous_riders
FROM stored s FULL JOIN delivered d USING (line_id, period)
