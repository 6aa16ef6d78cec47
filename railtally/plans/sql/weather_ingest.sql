-- uses: usable_weather_responses
WITH earliest AS (
    SELECT * FROM usable_weather_responses
    QUALIFY row_number() OVER (PARTITION BY line_id, period ORDER BY fetched_at, response_id) = 1
), days AS (
    SELECT *, unnest(range(json_array_length(daily, '$.time')::BIGINT)) AS i FROM earliest
), readings AS (
    SELECT *, json_extract_string(json_extract(daily, '$.time'), i) AS day_text,
           list_transform(
               list_transform(
                   ['temperature_2m_mean', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'rain_sum',
                    'weather_code', 'wind_speed_10m_max', 'wind_direction_10m_dominant'],
                   lambda measure: json_extract(json_extract(daily, measure), i)),
               lambda element: if(json_type(element) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(element AS DOUBLE), NULL)
           ) AS numbers
    FROM days
)
SELECT line_id, period, i + 1 AS row_no,
       if(regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day_text >= '0001', try_cast(day_text AS DATE), NULL) AS weather_date,
       numbers[1] AS temperature_2m_mean, numbers[2] AS temperature_2m_max, numbers[3] AS temperature_2m_min,
       numbers[4] AS precipitation_sum, numbers[5] AS rain_sum, trunc(numbers[6])::BIGINT AS weather_code,
       numbers[7] AS wind_speed_10m_max, numbers[8] AS wind_direction_10m_dominant
FROM readings
