-- uses: day_anomalies
SELECT line_id, service_date, (month(service_date) % 2)::INT AS fold, anomaly_type = '급감' AS is_drop FROM day_anomalies
