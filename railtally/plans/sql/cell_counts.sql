-- uses: record_cells
WITH texts AS (
    SELECT DISTINCT cell, trim(replace(cell, ',', ''), $white_space) AS text FROM record_cells
), numbers AS (
    SELECT *, if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), try_cast(text AS DOUBLE), NULL) AS number
    FROM texts
)
SELECT cell,
       CASE WHEN text = '' THEN 'blank'
            WHEN number IS NULL OR number >= pow(2, 63) THEN 'unreadable'
            WHEN number < 0 THEN 'negative'
            WHEN number <> floor(number) THEN 'truncated'
            ELSE 'whole' END AS outcome,
       if(outcome IN ('truncated', 'whole'), floor(number), 0)::BIGINT AS riders
FROM numbers
