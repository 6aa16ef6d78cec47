-- uses: daily_summary, matched_events
SELECT line_id, service_date, count(row_no) AS event_count,
       coalesce(string_agg(event_title, ', ' ORDER BY row_no), '진행 행사 없음') AS matching_events
FROM daily_summary LEFT JOIN matched_events USING (line_id, service_date)
GROUP BY line_id, service_date
