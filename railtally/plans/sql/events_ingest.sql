-- uses: portal_items
WITH earliest AS (
    SELECT * FROM event_responses JOIN rail_lines USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY line_id, period ORDER BY fetched_at, response_id) = 1
), entries AS (
    SELECT line_id, period, 0 AS item_no, strftime(holiday_date, 'HOL_%Y%m%d') AS event_id, holiday_name AS event_title,
           holiday_date::VARCHAR AS start_date, holiday_date::VARCHAR AS end_date, '전국' AS place,
           '법정공휴일' AS department, '공휴일' AS category, '' AS detail_url
    FROM earliest JOIN public_holidays ON strftime(holiday_date, '%Y-%m') = period
    UNION ALL
    SELECT line_id, period, item_no, printf('EVT_%s_%03d', replace(period, '-', ''), item_no), title, first_text, last_text,
           city || ' 관내', '시청 부서', kind, portal_url || '/notice?eventSeq=' || notice
    FROM earliest JOIN portal_items USING (response_id, line_id, period)
)
SELECT line_id, period, row_number() OVER (PARTITION BY line_id, period ORDER BY item_no, event_id) AS row_no,
       * EXCLUDE (line_id, period, item_no)
FROM entries
