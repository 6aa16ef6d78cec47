-- uses: matched_events, classified_days
WITH categories AS (
    SELECT DISTINCT line_id, service_date, coalesce(nullif(trim(category, $white_space), ''), '기타') AS kind FROM matched_events
)
SELECT coalesce(kind, '진행 행사 없음') AS category, count(DISTINCT line_id) AS line_count, count(*) AS day_count,
       count(*) FILTER (anomaly_type = '급증') AS surge_days, avg(total_count / baseline) FILTER (baseline > 0) AS mean_index
FROM classified_days LEFT JOIN categories USING (line_id, service_date)
GROUP BY ALL
