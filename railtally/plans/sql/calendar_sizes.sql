SELECT line_id, period, count(*) AS row_count FROM city_events GROUP BY ALL
