-- uses: record_cells
WITH texts AS (
    SELECT DISTINCT cell, replace(replace(trim(cell, $white_space), '-', ''), '/', '') AS text FROM record_cells
), padded AS (
    SELECT cell, CASE WHEN regexp_full_match(text, '[0-9]{8}') THEN text
                      WHEN regexp_full_match(text, '[0-9]{6}') THEN text || '01' END AS digits
    FROM texts
)
SELECT cell,
       if(digits[1:4] <> '0000', try_cast(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE), NULL) AS service_date,
       strftime(service_date, '%Y-%m') AS period
FROM padded
