SELECT *, strftime(service_date, '%Y-%m') AS count_period,
       if(direction = '승차', riders, 0) AS rides, if(direction = '하차', riders, 0) AS alights, rides + alights AS split
FROM hourly_counts
