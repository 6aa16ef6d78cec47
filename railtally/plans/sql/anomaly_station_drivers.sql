-- uses: station_days, day_anomalies, day_type_baselines
WITH candidates AS (
    SELECT line_id, a.service_date, anomaly_type, station_name, day_count,
           sum(if(s.service_date = a.service_date, s.total_count, 0))::BIGINT AS station_total, sum(s.total_count) AS station_sum
    FROM day_anomalies a
    JOIN station_days s USING (line_id, period, day_type)
    JOIN day_type_baselines USING (line_id, period, day_type)
    WHERE anomaly_type <> '정상'
    GROUP BY ALL
)
SELECT line_id, service_date,
       (row_number() OVER (
           PARTITION BY line_id, service_date
           ORDER BY (station_total * day_count - station_sum) * if(anomaly_type = '급증', -1, 1), station_name
       ))::INT AS position,
       anomaly_type, station_name, station_total, station_sum / day_count AS station_mean
FROM candidates
QUALIFY position <= 3
