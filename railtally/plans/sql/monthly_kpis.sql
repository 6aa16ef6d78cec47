-- uses: daily_summary, day_types
SELECT line_id, period, format('{}년 {}월', period[1:4], period[6:7]::INT) AS period_ko,
       sum(total_count + unsplit_count)::BIGINT AS total_ridership, format('{:,}', total_ridership) AS total_text,
       round_even(total_ridership / count(*), 0)::BIGINT AS daily_average_ridership,
       coalesce(round_even(avg(total_count) FILTER (day_type = '평일'), 0), 0)::BIGINT AS weekday_average,
       coalesce(round_even(avg(total_count) FILTER (day_type <> '평일'), 0), 0)::BIGINT AS weekend_average
FROM daily_summary JOIN day_types USING (service_date)
GROUP BY line_id, period
