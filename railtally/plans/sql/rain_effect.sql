-- uses: classified_days, day_weather
SELECT line_id, day_type,
       CASE WHEN precipitation_sum IS NULL OR precipitation_sum < 0 THEN 'unknown'
            WHEN precipitation_sum < 0.1 THEN 'dry' WHEN precipitation_sum < 5 THEN 'light'
            WHEN precipitation_sum < 30 THEN 'rain' ELSE 'heavy' END AS rain_band,
       count(*) AS day_count, count(*) FILTER (anomaly_type = '급감') AS drop_days,
       sum(total_count) / nullif(sum(baseline), 0) AS ridership_index
FROM classified_days LEFT JOIN day_weather USING (line_id, service_date)
GROUP BY ALL
