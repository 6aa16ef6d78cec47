-- uses: counts, day_types
SELECT line_id, station_name, service_date, count_period AS period, day_type, sum(split)::BIGINT AS total_count
FROM counts JOIN day_types USING (service_date)
GROUP BY line_id, station_name, service_date, count_period, day_type
