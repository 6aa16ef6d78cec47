-- uses: matched_events, day_event_matches, classified_days
SELECT line_id, period, row_no, event_title, count(*) AS day_count, count(*) FILTER (event_count = 1) AS sole_days,
       count(*) FILTER (anomaly_type = '급증') AS surge_days, sum(total_count)::BIGINT AS total_count,
       sum(total_count) / nullif(sum(baseline), 0) AS ridership_index
FROM matched_events JOIN day_event_matches USING (line_id, service_date) JOIN classified_days USING (line_id, period, service_date)
GROUP BY ALL
