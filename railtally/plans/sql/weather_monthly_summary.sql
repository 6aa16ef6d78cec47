-- uses: ridership_months
WITH typical AS (
    SELECT line_id, period, coalesce(any_value(weather_name), '알 수 없음(코드:' || weather_code || ')') AS name
    FROM weather_days LEFT JOIN weather_codes USING (weather_code)
    WHERE weather_code >= 0
    GROUP BY line_id, period, weather_code
    QUALIFY row_number() OVER (PARTITION BY line_id, period ORDER BY count(*) DESC, min(row_no)) = 1
)
SELECT line_id, period,
       round_even(sum(temperature_2m_mean::DECIMAL(18, 1) * 10)::BIGINT / count(temperature_2m_mean), 0) / 10 AS avg_temp,
       max(temperature_2m_max) AS max_temp, min(temperature_2m_min) AS min_temp,
       sum(coalesce(precipitation_sum, 0)::DECIMAL(18, 1))::DOUBLE AS total_precipitation,
       count(*) FILTER (precipitation_sum >= 0.1) AS precipitation_days, count(*) - precipitation_days AS no_precipitation_days,
       count(*) FILTER (precipitation_sum >= 30) AS heavy_rain_days, count(*) FILTER (wind_speed_10m_max >= 8) AS strong_wind_days,
       coalesce(any_value(name), '알 수 없음') AS representative_weather
FROM weather_days LEFT JOIN typical USING (line_id, period)
GROUP BY line_id, period
UNION ALL
SELECT line_id, period, 0, 0, 0, 0, 0, 0, 0, 0, '데이터 없음'
FROM ridership_months ANTI JOIN weather_days USING (line_id, period)
