-- uses: counts
SELECT line_id, count_period AS period,
       (row_number() OVER (
           PARTITION BY line_id, count_period ORDER BY sum(riders) DESC, service_date, hour_of_day, station_name
       ))::INT AS position,
       station_name, service_date, hour_of_day, sum(riders)::BIGINT AS total_count
FROM counts
WHERE direction IN ('승차', '하차')
GROUP BY line_id, count_period, station_name, service_date, hour_of_day
QUALIFY position <= 10
