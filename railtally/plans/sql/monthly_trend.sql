-- uses: daily_summary
WITH totals AS (
    SELECT line_id, period, (period || '-01')::DATE AS first_day, sum(total_count)::BIGINT AS total_count,
           avg(total_count) AS daily_average
    FROM daily_summary GROUP BY ALL
)
SELECT t.line_id, t.period, t.total_count, t.daily_average,
       t.daily_average / nullif(m.daily_average, 0) AS month_ratio, t.daily_average / nullif(y.daily_average, 0) AS year_ratio,
       (SELECT sum(total_count)::BIGINT FROM totals
        WHERE line_id = t.line_id AND period <= t.period AND period[1:4] = t.period[1:4]) AS year_to_date
FROM totals t
LEFT JOIN totals m ON m.line_id = t.line_id AND m.first_day = t.first_day - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.line_id = t.line_id AND y.first_day = t.first_day - INTERVAL 1 YEAR
