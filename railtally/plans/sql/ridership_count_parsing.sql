-- uses: record_cells, cell_counts
SELECT cell AS raw_count, outcome, riders, count(*) AS cell_count
FROM record_cells JOIN cell_counts USING (cell)
WHERE role = 'hour'
GROUP BY ALL
