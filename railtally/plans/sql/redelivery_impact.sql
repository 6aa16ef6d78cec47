-- uses: day_anomalies, ridership_normalize
WITH totals AS (
    SELECT line_id, period, service_date, sum(if(direction = '합계', 0, riders))::BIGINT AS total_count,
           CASE WHEN service_date IN (SELECT holiday_date FROM public_holidays) THEN 2 ELSE isodow(service_date) // 6 END AS kind
    FROM ridership_normalize SEMI JOIN day_anomalies USING (line_id, period)
    GROUP BY line_id, period, service_date
), delivered AS (
    SELECT *, round_even(1000 * (total_count * count(*) OVER peers - sum(total_count) OVER peers)
                         / nullif(sum(total_count) OVER peers, 0), 0) AS tenths,
           CASE WHEN tenths >= 150 THEN '급증' WHEN tenths <= -150 THEN '급감' ELSE '정상' END AS anomaly_type
    FROM totals
    WINDOW peers AS (PARTITION BY line_id, period, kind)
), stored AS (
    SELECT * FROM day_anomalies SEMI JOIN totals USING (line_id, period)
)
SELECT line_id, service_date, s.total_count AS stored_total, s.anomaly_type AS stored_type,
       d.total_count AS delivered_total, d.anomaly_type AS delivered_type
FROM stored s FULL JOIN delivered d USING (line_id, service_date)
WHERE s.total_count IS DISTINCT FROM d.total_count OR s.anomaly_type <> d.anomaly_type
