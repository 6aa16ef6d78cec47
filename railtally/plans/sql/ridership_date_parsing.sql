-- uses: record_cells, cell_dates
SELECT cell AS raw_date, service_date, period, count(*) AS record_count
FROM record_cells JOIN cell_dates USING (cell)
WHERE role = 'date'
GROUP BY ALL
