-- uses: station_hour_profile
SELECT station_id, round(sum((mean_rides + mean_alights) * day_count))::BIGINT AS profile_riders,
       list(mean_rides * day_count ORDER BY hour_of_day) || list(mean_alights * day_count ORDER BY hour_of_day) AS riders
FROM station_hour_profile
WHERE day_type = '평일'
GROUP BY station_id
HAVING profile_riders > 0
