-- uses: station_summary
SELECT line_id, period, zone_name, count(*) AS station_count, sum(ride_count)::BIGINT AS ride_count,
       sum(alight_count)::BIGINT AS alight_count, sum(total_count)::BIGINT AS total_count,
       coalesce(sum(total_count) / nullif(sum(sum(total_count)) OVER (PARTITION BY line_id, period), 0), 0) AS share,
       arg_min(station_name, station_rank) AS top_station
FROM station_summary
GROUP BY line_id, period, zone_name
