-- uses: daily_summary, station_days
WITH spans AS (
    SELECT line_id, min(service_date) + unnest(range(max(service_date) - min(service_date) + 1))::INT AS service_date
    FROM daily_summary GROUP BY line_id
), missed AS (
    SELECT station_id, service_date, d.total_count IS NULL AS line_silent,
           service_date - (row_number() OVER (PARTITION BY station_id ORDER BY service_date))::INT AS run
    FROM spans
    JOIN stations USING (line_id)
    LEFT JOIN daily_summary d USING (line_id, service_date)
    ANTI JOIN station_days USING (line_id, station_name, service_date)
)
SELECT station_id, min(service_date) AS gap_start, max(service_date) AS gap_end, count(*) AS gap_days,
       count(*) FILTER (line_silent) AS line_silent_days
FROM missed
GROUP BY station_id, run
