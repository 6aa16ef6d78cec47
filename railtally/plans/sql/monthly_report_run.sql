-- uses: hourly_counts=ridership_normalize, weather_days=weather_ingest, city_events=events_ingest
-- uses: monthly_report_backfill, monthly_kpis, narrative_facts, day_anomalies, weather_monthly_summary
-- uses: ridership_validation, weather_validation, events_validation
WITH unusual AS (
    SELECT line_id, period, count(*) FILTER (anomaly_type = '급증') AS surge_count, count(*) FILTER (anomaly_type = '급감') AS drop_count
    FROM day_anomalies GROUP BY ALL
)
SELECT line_id, period, k.total_ridership, daily_average_ridership, weekday_average, weekend_average, top_station,
       morning_peak_hour, evening_peak_hour, rainy_drop_days, event_surge_days, surge_count, drop_count,
       total_precipitation, representative_weather,
       r.status AS ridership_status, w.status AS weather_status, e.status AS event_status
FROM monthly_report_backfill
JOIN monthly_kpis k USING (line_id, period)
JOIN narrative_facts USING (line_id, period)
JOIN unusual USING (line_id, period)
JOIN weather_monthly_summary USING (line_id, period)
JOIN ridership_validation r USING (line_id, period)
JOIN weather_validation w USING (line_id, period)
JOIN events_validation e USING (line_id, period)
WHERE outcome = 'done'
