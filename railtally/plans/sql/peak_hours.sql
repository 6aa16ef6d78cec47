-- uses: hourly_summary
SELECT line_id, period,
       first(hour_of_day ORDER BY total_count DESC, hour_of_day) FILTER (hour_of_day IN (7, 8, 9)) AS morning_peak_hour,
       max(total_count) FILTER (hour_of_day IN (7, 8, 9)) AS morning_peak_count,
       first(hour_of_day ORDER BY total_count DESC, hour_of_day) FILTER (hour_of_day IN (17, 18, 19)) AS evening_peak_hour,
       max(total_count) FILTER (hour_of_day IN (17, 18, 19)) AS evening_peak_count
FROM hourly_summary
GROUP BY line_id, period
