-- uses: daily_summary
SELECT line_id, period, (isodow(service_date) - 1)::INT AS weekday, '월화수목금토일'[isodow(service_date)] AS weekday_ko,
       sum(ride_count)::BIGINT AS ride_count, sum(alight_count)::BIGINT AS alight_count,
       sum(total_count)::BIGINT AS total_count, count(*) AS days_count,
       round_even(10 * sum(total_count) / count(*), 0) / 10 AS average_daily_count
FROM daily_summary
GROUP BY ALL
