-- uses: counts, ridership_months
WITH grid AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day FROM ridership_months
), totals AS (
    SELECT g.line_id, g.period, g.hour_of_day, coalesce(sum(rides), 0)::BIGINT AS ride_count,
           coalesce(sum(alights), 0)::BIGINT AS alight_count, coalesce(sum(split), 0)::BIGINT AS total_count
    FROM grid g LEFT JOIN counts c ON c.line_id = g.line_id AND c.count_period = g.period AND c.hour_of_day = g.hour_of_day
    GROUP BY ALL
)
SELECT *, coalesce(round_even(10000::HUGEINT * total_count / nullif(sum(total_count) OVER line_month, 0), 0) / 100, 0) AS share_ratio
FROM totals
WINDOW line_month AS (PARTITION BY line_id, period)
