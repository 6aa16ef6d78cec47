-- uses: station_days, sound_day_weather
SELECT station_id, count(*) AS day_count,
       nullif(corr(total_count, precipitation_sum), 'NaN'::DOUBLE) AS rain_corr,
       nullif(corr(total_count, temperature_2m_mean), 'NaN'::DOUBLE) AS temperature_corr,
       nullif(corr(total_count, wind_speed_10m_max), 'NaN'::DOUBLE) AS wind_corr
FROM station_days JOIN stations USING (line_id, station_name) JOIN sound_day_weather USING (line_id, service_date)
WHERE day_type = '평일'
GROUP BY station_id
HAVING count(*) >= 10
