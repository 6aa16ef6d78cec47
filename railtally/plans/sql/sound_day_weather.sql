-- uses: day_weather, weather_row_issues
SELECT * FROM day_weather w
WHERE wind_speed_10m_max IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM weather_row_issues i
    WHERE i.line_id = w.line_id AND i.period = strftime(w.service_date, '%Y-%m') AND i.row_no = w.row_no
)
