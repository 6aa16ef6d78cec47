WITH turned AS (
    SELECT *, wind_direction_10m_dominant - 360 * floor(wind_direction_10m_dominant / 360) AS angle FROM weather_days
)
SELECT line_id, period,
       CASE WHEN angle IS NULL THEN '풍향 불명' WHEN angle < 22.5 THEN '북풍' WHEN angle < 67.5 THEN '북동풍'
            WHEN angle < 112.5 THEN '동풍' WHEN angle < 157.5 THEN '남동풍' WHEN angle < 202.5 THEN '남풍'
            WHEN angle < 247.5 THEN '남서풍' WHEN angle < 292.5 THEN '서풍' WHEN angle < 337.5 THEN '북서풍'
            ELSE '북풍' END AS octant,
       count(*) AS day_count, max(wind_speed_10m_max) AS max_wind
FROM turned
GROUP BY ALL
