-- uses: station_summary
WITH pairs AS (
    SELECT line_id, period, s.station_rank, s.total_count,
           sum(busier.total_count) AS running_total, sum(busier.total_count - s.total_count) AS differences
    FROM station_summary s JOIN station_summary busier USING (line_id, period)
    WHERE busier.station_rank <= s.station_rank
    GROUP BY ALL
), with_totals AS (
    SELECT *, nullif(sum(total_count) OVER (PARTITION BY line_id, period), 0) AS line_total FROM pairs
)
SELECT line_id, period, count(*) AS station_count, max(total_count) / line_total AS top_share,
       (min(station_rank) FILTER (2 * running_total >= line_total))::BIGINT AS stations_for_half,
       sum(differences) / (count(*) * line_total) AS gini
FROM with_totals
GROUP BY line_id, period, line_total
