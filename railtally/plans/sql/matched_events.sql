-- uses: daily_summary, event_texts, events_validate_repair
SELECT line_id, period, service_date, row_no, event_title, category
FROM daily_summary JOIN event_texts USING (line_id, period) JOIN events_validate_repair v USING (line_id, period, row_no)
WHERE v.validation_status <> 'INVALID' AND title <> '' AND service_date BETWEEN start_day AND end_day
