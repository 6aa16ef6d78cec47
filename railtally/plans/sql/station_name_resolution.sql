-- uses: record_cells, cell_stations
SELECT line_id, cell AS raw_name, station_name, listed, station_code, zone_name, line_order, count(*) AS record_count
FROM record_cells JOIN cell_stations USING (line_id, cell)
WHERE role = 'station'
GROUP BY ALL
