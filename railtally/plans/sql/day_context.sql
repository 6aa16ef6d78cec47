-- uses: day_anomalies, day_weather_labels, day_event_matches
SELECT a.*, weather_summary, precipitation_sum, matching_events
FROM day_anomalies a JOIN day_weather_labels USING (line_id, service_date) JOIN day_event_matches USING (line_id, service_date)
