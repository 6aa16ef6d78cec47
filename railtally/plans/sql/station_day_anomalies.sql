-- uses: station_days, day_anomalies
WITH days AS (
    SELECT *, sum(total_count) OVER peers AS peer_total, count(*) OVER peers AS peer_days
    FROM station_days
    WINDOW peers AS (PARTITION BY line_id, station_name, period, day_type)
), classified AS (
    SELECT line_id, station_name, service_date, day_type, total_count, (peer_total // peer_days)::BIGINT AS mean_count,
           round_even(1000 * (total_count * peer_days - peer_total) / nullif(peer_total, 0), 0) / 10 AS deviation_percent,
           CASE WHEN deviation_percent >= 15 THEN '급증' WHEN deviation_percent <= -15 THEN '급감' END AS anomaly_type
    FROM days
)
SELECT s.*, s.anomaly_type = l.anomaly_type AS line_wide
FROM classified s JOIN day_anomalies l USING (line_id, service_date)
WHERE s.anomaly_type IS NOT NULL
