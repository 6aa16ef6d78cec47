SELECT line_id, strftime(service_date, '%Y-%m') AS period, count(*) AS row_count,
       count(*) FILTER (loaded_at::DATE > service_date + 1) AS late_rows,
       max(loaded_at::DATE - service_date)::INT AS longest_delay_days, max(loaded_at)::DATE AS last_loaded_on,
       sum(riders)::BIGINT AS riders,
       sum(if(loaded_at::DATE > last_day(service_date) + 1, riders, 0))::BIGINT AS riders_after_closing
FROM hourly_counts
GROUP BY line_id, period
