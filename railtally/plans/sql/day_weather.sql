SELECT * EXCLUDE (period, weather_date), weather_date AS service_date
FROM weather_days
WHERE period = strftime(weather_date, '%Y-%m')
QUALIFY row_no = min(row_no) OVER (PARTITION BY line_id, weather_date)
