-- uses: daily_summary
WITH trends AS (
    SELECT line_id, d.service_date, d.total_count, if(count(*) = 7, avg(near.total_count), NULL) AS trend
    FROM daily_summary d JOIN daily_summary near USING (line_id)
    WHERE abs(d.service_date - near.service_date) <= 3
    GROUP BY line_id, d.service_date, d.total_count
), factors AS (
    SELECT *, avg(total_count / nullif(trend, 0)) OVER (PARTITION BY line_id, isodow(service_date)) AS weekday_factor
    FROM trends
)
SELECT *, total_count / nullif(trend * weekday_factor, 0) AS remainder FROM factors
