-- uses: header_cells
SELECT file_id,
       min(position) FILTER (regexp_matches(replace(header_cell, ' ', ''), '일자|날짜|사용일')) AS date_position,
       min(position) FILTER (contains(replace(header_cell, ' ', ''), '역명')) AS station_position
FROM header_cells
GROUP BY file_id
HAVING date_position IS NOT NULL AND station_position IS NOT NULL
