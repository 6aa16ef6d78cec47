-- uses: ridership_file_selection, record_cells, cell_dates, cell_counts, cell_stations
WITH records AS (
    SELECT file_id, row_no,
           max(cell) FILTER (role = 'date') AS raw_date,
           max(cell) FILTER (role = 'station') AS raw_name,
           max(cell) FILTER (role = 'direction') AS raw_direction
    FROM record_cells WHERE usable GROUP BY ALL
)
SELECT f.file_id, f.chosen, f.line_id, f.period, d.service_date, s.station_name,
       CASE WHEN raw_direction IS NULL THEN '하차'
            WHEN contains(raw_direction, '승차') THEN '승차'
            WHEN contains(raw_direction, '하차') THEN '하차'
            ELSE '합계' END AS direction,
       h.hour_of_day, n.riders
FROM records r
JOIN ridership_file_selection f ON f.file_id = r.file_id
JOIN cell_dates d ON d.cell = r.raw_date AND d.period = f.period
JOIN cell_stations s ON s.line_id = f.line_id AND s.cell = r.raw_name
JOIN record_cells h ON h.file_id = r.file_id AND h.row_no = r.row_no AND h.role = 'hour'
JOIN cell_counts n ON n.cell = h.cell
