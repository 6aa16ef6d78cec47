-- uses: counts
WITH marked AS (
    SELECT *, EXISTS (SELECT 1 FROM stations s WHERE s.line_id = c.line_id AND s.station_name = c.station_name) AS listed
    FROM counts c
)
SELECT line_id, count_period AS period, sum(riders)::BIGINT AS grand_total,
       sum(split)::BIGINT AS split_total, sum(riders - split)::BIGINT AS unsplit_total,
       sum(if(listed, split, 0))::BIGINT AS listed_total, sum(if(listed, 0, split))::BIGINT AS unlisted_total,
       sum(if(hour_of_day <= 23, split, 0))::BIGINT AS grid_total, sum(if(hour_of_day <= 23, 0, split))::BIGINT AS off_grid_total
FROM marked
GROUP BY line_id, count_period
