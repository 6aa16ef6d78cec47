WITH spans AS (
    SELECT *, unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'all']) AS span
    FROM hourly_counts WHERE riders > 0
)
SELECT span, sum(riders) AS riders, count(DISTINCT (line_id, station_name)) AS stations,
       count(DISTINCT (line_id, station_name, service_date)) AS station_days
FROM spans
GROUP BY span
