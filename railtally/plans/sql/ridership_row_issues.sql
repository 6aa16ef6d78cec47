-- uses: ridership_file_selection, checked_columns, record_cells, cell_dates, cell_counts, cell_stations
WITH checked AS (
    SELECT * FROM record_cells JOIN checked_columns USING (file_id) JOIN ridership_file_selection USING (file_id, line_id)
    WHERE chosen
)
SELECT file_id, row_no, position, 'bad_date' AS code, 'error' AS level, cell
FROM checked JOIN cell_dates USING (cell) WHERE position = date_position AND service_date IS NULL
UNION ALL
SELECT file_id, row_no, position, 'other_month', 'warning', cell
FROM checked c JOIN cell_dates d USING (cell) WHERE position = date_position AND d.period <> c.period
UNION ALL
SELECT file_id, row_no, position, 'unlisted_station', 'warning', cell
FROM checked JOIN cell_stations USING (line_id, cell) WHERE position = station_position AND NOT listed
UNION ALL
SELECT file_id, row_no, position, 'negative_value', 'error', cell
FROM checked JOIN cell_counts USING (cell)
WHERE position NOT IN (date_position, station_position) AND outcome = 'negative' AND NOT contains(cell, ',')
