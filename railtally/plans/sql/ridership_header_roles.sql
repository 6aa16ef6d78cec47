-- uses: header_cells
WITH kinds AS (
    SELECT *, CASE WHEN regexp_matches(replace(header_cell, ' ', ''), '일자|날짜|사용일') THEN 'date'
                   WHEN contains(replace(header_cell, ' ', ''), '역명') THEN 'station'
                   WHEN regexp_matches(replace(header_cell, ' ', ''), '구분|승하차') THEN 'direction' END AS kind
    FROM header_cells
), roles AS (
    SELECT *, CASE WHEN kind IS NOT NULL AND position = max(position) OVER (PARTITION BY file_id, kind) THEN kind
                   WHEN regexp_matches(header_cell, '[0-9]') THEN 'hour'
                   ELSE 'ignored' END AS role
    FROM kinds
)
SELECT file_id, position, header_cell, role,
       CASE WHEN role = 'hour' THEN regexp_extract(header_cell, '[0-9]+')[1:2]::INT END AS hour_of_day,
       bool_or(role = 'date') OVER whole_file AND bool_or(role = 'station') OVER whole_file AS usable
FROM roles
WINDOW whole_file AS (PARTITION BY file_id)
