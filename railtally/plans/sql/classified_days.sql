-- uses: daily_summary, day_types
WITH days AS (
    SELECT *, sum(total_count) OVER peers AS peer_total, count(*) OVER peers AS peer_days
    FROM daily_summary JOIN day_types USING (service_date)
    WINDOW peers AS (PARTITION BY line_id, period, day_type)
)
SELECT line_id, service_date, period, day_type, total_count, (peer_total // peer_days)::BIGINT AS mean_count,
       coalesce(round_even(1000 * (total_count * peer_days - peer_total) / nullif(peer_total, 0), 0), 0)::BIGINT / 10 AS deviation_percent,
       CASE WHEN deviation_percent >= 15 THEN '급증' WHEN deviation_percent <= -15 THEN '급감' ELSE '정상' END AS anomaly_type,
       peer_total / peer_days AS baseline
FROM days
