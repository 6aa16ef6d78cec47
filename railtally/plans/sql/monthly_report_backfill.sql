-- uses: ridership_file_selection, ridership_header_roles, ridership_normalize, usable_weather_responses
WITH chosen_files AS (
    SELECT line_id, period, file_id FROM ridership_file_selection WHERE chosen
), delivered AS (
    SELECT line_id, period FROM chosen_files
    UNION SELECT line_id, period FROM weather_responses
    UNION SELECT line_id, period FROM event_responses
), sizes AS (
    SELECT line_id, period, count(*) AS row_count, sum(riders) AS riders FROM ridership_normalize GROUP BY ALL
), fetched AS (
    SELECT DISTINCT line_id, period, true AS has_weather FROM usable_weather_responses
), headers AS (
    SELECT DISTINCT file_id, usable FROM ridership_header_roles
)
SELECT line_id, period,
       CASE WHEN file_id IS NULL THEN 'no_file' WHEN has_weather IS NULL THEN 'no_weather'
            WHEN usable IS NOT TRUE THEN 'bad_header' WHEN row_count IS NULL THEN 'no_rows'
            WHEN riders > 9223372036854775807 THEN 'too_large' ELSE 'done' END AS outcome,
       file_id, if(outcome = 'done', row_count, NULL) AS fact_rows, if(outcome = 'done', riders, NULL)::BIGINT AS total_ridership
FROM delivered
LEFT JOIN chosen_files USING (line_id, period) LEFT JOIN headers USING (file_id)
LEFT JOIN fetched USING (line_id, period) LEFT JOIN sizes USING (line_id, period)
