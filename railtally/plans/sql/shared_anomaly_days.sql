-- uses: day_anomalies, day_weather_labels, day_event_matches
SELECT service_date, count(*) AS line_count,
       count(*) FILTER (anomaly_type = '급증') AS surge_lines, count(*) FILTER (anomaly_type = '급감') AS drop_lines,
       count(*) FILTER (anomaly_type = '급감' AND precipitation_sum >= 5) AS rainy_drop_lines,
       count(*) FILTER (anomaly_type = '급증' AND event_count > 0) AS event_surge_lines
FROM day_anomalies JOIN day_weather_labels USING (line_id, service_date) JOIN day_event_matches USING (line_id, service_date)
GROUP BY service_date
