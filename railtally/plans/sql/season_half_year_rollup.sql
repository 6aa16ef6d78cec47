-- uses: daily_summary
WITH spans AS (
    SELECT *, 'season' AS grain, (date_trunc('quarter', service_date + INTERVAL 1 MONTH) - INTERVAL 1 MONTH)::DATE AS start_date, 3 AS months
    FROM daily_summary
    UNION ALL
    SELECT *, 'half', make_date(year(service_date), if(month(service_date) < 7, 1, 7), 1), 6 FROM daily_summary
    UNION ALL
    SELECT *, 'year', make_date(year(service_date), 1, 1), 12 FROM daily_summary
)
SELECT line_id, grain, start_date, count(*) AS day_count, sum(total_count)::BIGINT AS total_count,
       avg(total_count) AS daily_average, count(*) = (start_date + to_months(months))::DATE - start_date AS complete,
       first(service_date ORDER BY total_count DESC, service_date) AS peak_date
FROM spans
GROUP BY line_id, grain, start_date, months
