-- uses: station_summary
SELECT s.line_id, s.period, s.station_name, s.station_rank, s.total_count,
       p.station_rank AS previous_rank, p.total_count AS previous_total, p.station_rank - s.station_rank AS rank_gain,
       (SELECT min(station_rank) FROM station_summary
        WHERE line_id = s.line_id AND station_name = s.station_name AND period <= s.period) AS best_rank
FROM station_summary s
LEFT JOIN station_summary p ON p.line_id = s.line_id AND p.station_name = s.station_name
                           AND p.period = strftime((s.period || '-01')::DATE - 1, '%Y-%m')
