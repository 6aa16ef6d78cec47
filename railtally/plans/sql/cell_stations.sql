-- uses: record_cells, header_cells
WITH texts AS (
    SELECT DISTINCT line_id, cell, replace(trim(cell, $white_space), ' ', '') AS text
    FROM record_cells JOIN header_cells USING (file_id, position)
    WHERE contains(replace(header_cell, ' ', ''), '역명')
), cleaned AS (
    SELECT *, if(length(text) > 2 AND ends_with(text, '역'), left(text, length(text) - 1), text) AS name FROM texts
)
SELECT c.line_id, cell, coalesce(station_name, name) AS station_name, station_id IS NOT NULL AS listed,
       coalesce(station_code, 'LRT999') AS station_code, coalesce(zone_name, '기타권역') AS zone_name,
       coalesce(line_order, 999) AS line_order
FROM cleaned c
LEFT JOIN stations s ON s.line_id = c.line_id AND name <> '' AND (contains(s.station_name, name) OR contains(name, s.station_name))
QUALIFY row_number() OVER (PARTITION BY c.line_id, cell ORDER BY s.line_order, station_id) = 1
