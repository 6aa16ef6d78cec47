-- uses: event_texts, ridership_months
WITH month_days AS (
    SELECT *, (period || '-01')::DATE + unnest(range(day(last_day((period || '-01')::DATE))))::INT AS calendar_day
    FROM ridership_months
)
SELECT line_id, title AS event_title, start_day AS start_date, end_day AS end_date, m.period,
       count(DISTINCT calendar_day)::INT AS overlap_days, bool_or(e.period = m.period) AS listed
FROM event_texts e JOIN month_days m USING (line_id)
WHERE title <> '' AND calendar_day BETWEEN start_day AND end_day
GROUP BY line_id, title, start_day, end_day, m.period
