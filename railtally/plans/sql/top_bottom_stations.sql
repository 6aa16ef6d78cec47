-- uses: station_summary
SELECT line_id, period, 'top' AS side, station_rank AS position, station_name, station_rank, total_count, share_ratio
FROM station_summary WHERE station_rank <= 5
UNION ALL
SELECT line_id, period, 'bottom', (count(*) OVER (PARTITION BY line_id, period) - station_rank + 1)::INT AS from_last,
       station_name, station_rank, total_count, share_ratio
FROM station_summary QUALIFY from_last <= 5
