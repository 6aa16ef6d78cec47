WITH readings AS (
    SELECT line_id, period, row_no,
           unnest(['temperature_2m_mean', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'weather_code']) AS measure,
           weather_date,
           unnest([temperature_2m_mean, temperature_2m_max, temperature_2m_min, precipitation_sum, weather_code]) AS reading
    FROM weather_days
)
SELECT *, if(reading IS NULL, 'missing', 'out_of_range') AS problem
FROM readings
WHERE reading IS NULL OR CASE measure WHEN 'precipitation_sum' THEN reading < 0
                                      WHEN 'weather_code' THEN reading < 0 OR reading > 99
                                      ELSE reading < -40 OR reading > 50 END
