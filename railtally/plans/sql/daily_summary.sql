-- uses: counts
SELECT line_id, service_date, count_period AS period, sum(rides)::BIGINT AS ride_count, sum(alights)::BIGINT AS alight_count,
       sum(riders - split)::BIGINT AS unsplit_count, sum(split)::BIGINT AS total_count
FROM counts
GROUP BY line_id, service_date, count_period
