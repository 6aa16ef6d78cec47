-- uses: station_days
SELECT line_id, station_name, d.service_date, d.total_count,
       avg(e.total_count) FILTER (d.service_date - e.service_date < 7) AS average_7,
       avg(e.total_count) FILTER (d.service_date - e.service_date < 28) AS average_28,
       count(*) FILTER (d.service_date - e.service_date < 28) AS days_28,
       coalesce(d.total_count > max(e.total_count) FILTER (e.service_date < d.service_date), false) AS record_high
FROM station_days d JOIN station_days e USING (line_id, station_name)
WHERE e.service_date <= d.service_date
GROUP BY line_id, station_name, d.service_date, d.total_count
