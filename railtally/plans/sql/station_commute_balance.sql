-- uses: counts, day_types
SELECT station_id, count_period AS period,
       sum(if(hour_of_day IN (7, 8, 9), rides, 0))::BIGINT AS morning_rides,
       sum(if(hour_of_day IN (7, 8, 9), alights, 0))::BIGINT AS morning_alights,
       sum(if(hour_of_day IN (17, 18, 19), rides, 0))::BIGINT AS evening_rides,
       sum(if(hour_of_day IN (17, 18, 19), alights, 0))::BIGINT AS evening_alights,
       CASE WHEN morning_rides > morning_alights AND evening_alights > evening_rides THEN 'home'
            WHEN morning_rides < morning_alights AND evening_alights < evening_rides THEN 'work'
            ELSE 'mixed' END AS station_role
FROM counts JOIN stations USING (line_id, station_name) JOIN day_types USING (service_date)
WHERE day_type = '평일'
GROUP BY station_id, count_period
