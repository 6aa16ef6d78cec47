-- uses: event_texts
WITH checked AS (
    SELECT *, list_filter([
        if(title = '', 'empty_title', NULL),
        if(NOT start_shaped, 'bad_start', NULL),
        if(start_shaped AND end_shaped AND (start_day IS NULL OR end_day IS NULL), 'unreal_date', NULL),
        if(end_day < start_day, 'end_before_start', NULL),
        if(row_number() OVER (PARTITION BY line_id, period, title, start_text, venue ORDER BY row_no) > 1, 'repeat', NULL),
        if(start_day IS NOT NULL AND end_day IS NOT NULL AND (start_text[1:7] > period OR end_text[1:7] < period), 'outside_month', NULL)
    ], lambda issue: issue IS NOT NULL) AS issues
    FROM event_texts
)
SELECT line_id, period, row_no, if(given_end = '', start_text, end_date) AS end_date,
       if(starts_with(link, '/'), coalesce(portal_url, '') || link, detail_url) AS detail_url, issues,
       CASE WHEN list_has_any(issues, ['repeat', 'outside_month']) THEN 'WARNING'
            WHEN len(issues) > 0 THEN 'INVALID' ELSE 'VALID' END AS validation_status
FROM checked LEFT JOIN rail_lines USING (line_id)
