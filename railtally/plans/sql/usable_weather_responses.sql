WITH parsed AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.daily') AS daily FROM weather_responses
)
SELECT * FROM parsed
WHERE json_type(daily, '$.time') = 'ARRAY'
  AND list_distinct(json_type(daily, '$.*')) = ['ARRAY']
  AND len(list_distinct(json_array_length(daily, '$.*'))) = 1
