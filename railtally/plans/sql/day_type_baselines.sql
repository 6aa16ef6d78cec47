-- uses: daily_summary, day_types
SELECT line_id, period, day_type, count(*) AS day_count, avg(total_count) AS mean_total,
       coalesce(stddev_samp(total_count), 0) AS std_total
FROM daily_summary JOIN day_types USING (service_date)
GROUP BY ALL
