-- uses: counts, ridership_months
WITH totals AS (
    SELECT m.line_id, m.period, s.station_name, zone_name, line_order, station_id,
           coalesce(sum(rides), 0)::BIGINT AS ride_count, coalesce(sum(alights), 0)::BIGINT AS alight_count,
           coalesce(sum(split), 0)::BIGINT AS total_count
    FROM ridership_months m
    JOIN stations s ON s.line_id = m.line_id
    LEFT JOIN counts c ON c.line_id = m.line_id AND c.count_period = m.period AND c.station_name = s.station_name
    GROUP BY ALL
)
SELECT line_id, period, station_name, ride_count, alight_count, total_count,
       coalesce(round_even(10000::HUGEINT * total_count / nullif(sum(total_count) OVER line_month, 0), 0) / 100, 0) AS share_ratio,
       (row_number() OVER (line_month ORDER BY total_count DESC, line_order, station_id))::INT AS station_rank, zone_name
FROM totals
WINDOW line_month AS (PARTITION BY line_id, period)
