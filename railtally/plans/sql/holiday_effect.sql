-- uses: daily_summary
WITH around AS (
    SELECT *, unnest([-1, 0, 1]) AS day_offset FROM public_holidays
), ordinary AS (
    SELECT * FROM daily_summary WHERE service_date NOT IN (SELECT holiday_date FROM public_holidays)
)
SELECT d.line_id, holiday_date, day_offset, holiday_name, d.total_count, count(o.service_date) AS comparison_days,
       d.total_count / nullif(avg(o.total_count), 0) AS ridership_index
FROM around
JOIN daily_summary d ON d.service_date = holiday_date + day_offset
LEFT JOIN ordinary o ON o.line_id = d.line_id AND abs(o.service_date - d.service_date) IN (7, 14, 21, 28)
GROUP BY d.line_id, holiday_date, day_offset, holiday_name, d.total_count
