-- uses: ridership_file_selection, file_counts
WITH ranked AS (
    SELECT file_id, row_number() OVER (PARTITION BY line_id, period ORDER BY as_of_date DESC, received_at DESC, file_id DESC) AS place
    FROM ridership_file_selection JOIN ridership_files USING (file_id, line_id)
    WHERE candidate
    QUALIFY count(*) OVER (PARTITION BY line_id, period) >= 2
), sums AS (
    SELECT place, line_id, service_date, station_name, direction, hour_of_day, sum(riders)::BIGINT AS riders
    FROM file_counts JOIN ranked USING (file_id) GROUP BY ALL
)
SELECT line_id, service_date, station_name, direction, hour_of_day,
       CASE WHEN o.riders IS NULL THEN 'added' WHEN n.riders IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.riders AS old_riders, n.riders AS new_riders
FROM (SELECT * FROM sums WHERE place = 2) o
FULL JOIN (SELECT * FROM sums WHERE place = 1) n USING (line_id, service_date, station_name, direction, hour_of_day)
WHERE o.riders IS DISTINCT FROM n.riders
