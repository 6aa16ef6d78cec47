-- uses: day_anomalies
WITH unusual AS (
    SELECT * FROM day_anomalies WHERE anomaly_type <> '정상'
), starts AS (
    SELECT line_id, service_date AS start_date FROM unusual u
    WHERE NOT EXISTS (
        SELECT 1 FROM unusual eve
        WHERE eve.line_id = u.line_id AND eve.service_date = u.service_date - 1 AND eve.anomaly_type = u.anomaly_type
    )
)
SELECT u.line_id, start_date, max(service_date) AS end_date, anomaly_type, count(*) AS day_count,
       sum(total_count)::BIGINT AS total_count,
       if(anomaly_type = '급증', max(deviation_percent), min(deviation_percent)) AS peak_deviation
FROM unusual u ASOF JOIN starts s ON s.line_id = u.line_id AND u.service_date >= s.start_date
GROUP BY u.line_id, start_date, anomaly_type
