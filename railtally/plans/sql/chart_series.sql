-- uses: station_summary, hourly_summary, weekday_summary, daily_summary, day_weather_labels
SELECT line_id, period, 'station_rank' AS chart,
       (row_number() OVER (PARTITION BY line_id, period ORDER BY station_rank DESC))::INT AS position,
       station_name AS label, total_count::DOUBLE AS first_amount, NULL::DOUBLE AS second_amount,
       station_rank = 1 AS highlight, 1.15::DOUBLE * max(total_count) OVER (PARTITION BY line_id, period) AS axis_max
FROM station_summary
UNION ALL
SELECT line_id, period, 'hourly', hour_of_day + 1, hour_of_day::VARCHAR, ride_count, alight_count, false, NULL
FROM hourly_summary
UNION ALL
SELECT line_id, period, 'weekday', (row_number() OVER (PARTITION BY line_id, period ORDER BY weekday))::INT,
       weekday_ko, average_daily_count, NULL, weekday_ko IN ('토', '일'),
       1.12 * max(average_daily_count) OVER (PARTITION BY line_id, period)
FROM weekday_summary
UNION ALL
SELECT line_id, period, 'daily_weather', (row_number() OVER (line_month ORDER BY service_date))::INT,
       day(service_date)::VARCHAR, total_count, precipitation_sum, false,
       if(max(precipitation_sum) OVER line_month > 0, 3 * max(precipitation_sum) OVER line_month, 10)
FROM daily_summary JOIN day_weather_labels USING (line_id, service_date)
WINDOW line_month AS (PARTITION BY line_id, period)
