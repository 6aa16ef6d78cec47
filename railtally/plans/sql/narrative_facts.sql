-- uses: peak_hours, station_summary, day_context
WITH ends AS (
    SELECT line_id, period, arg_min(station_name, station_rank) AS top_station, max(total_count) AS most,
           arg_max(station_name, station_rank) AS bottom_station, min(total_count) AS fewest
    FROM station_summary GROUP BY ALL
), cited AS (
    SELECT line_id, period,
           list(strftime(service_date, '%d일') ORDER BY service_date)
               FILTER (anomaly_type = '급감' AND precipitation_sum >= 5) AS drops,
           list(strftime(service_date, '%d일(') || matching_events || ')' ORDER BY service_date)
               FILTER (anomaly_type = '급증' AND NOT contains(matching_events, '행사 없음')) AS surges
    FROM day_context GROUP BY ALL
)
SELECT line_id, period, top_station, coalesce(most, 0) AS top_count, bottom_station, coalesce(fewest, 0) AS bottom_count,
       morning_peak_hour, evening_peak_hour, coalesce(drops, []) AS rainy_drop_days, coalesce(surges, []) AS event_surge_days
FROM peak_hours JOIN cited USING (line_id, period) LEFT JOIN ends USING (line_id, period)
