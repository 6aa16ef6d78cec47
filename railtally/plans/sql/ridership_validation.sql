-- uses: ridership_file_selection, checked_columns, ridership_row_issues
WITH counted AS (
    SELECT line_id, period, file_name,
           (SELECT count(*) FROM ridership_rows WHERE file_id = f.file_id) AS total_rows,
           (SELECT count(DISTINCT row_no) FROM ridership_row_issues WHERE file_id = f.file_id AND level = 'error') AS invalid_rows,
           (SELECT count(*) FROM ridership_row_issues WHERE file_id = f.file_id AND level = 'error') AS errors,
           (SELECT count(*) FROM ridership_row_issues WHERE file_id = f.file_id AND level = 'warning') AS warning_count,
           f.file_id IN (SELECT file_id FROM checked_columns) AS checkable
    FROM ridership_file_selection f JOIN ridership_files USING (file_id, line_id)
    WHERE chosen
)
SELECT line_id, period, file_name,
       CASE WHEN NOT checkable OR total_rows = invalid_rows THEN 'FAIL' WHEN errors = 0 THEN 'PASS' ELSE 'WARNING' END AS status,
       total_rows, if(checkable, total_rows - invalid_rows, 0) AS valid_rows, invalid_rows,
       if(checkable AND total_rows > 0, errors, 1) AS error_count, warning_count
FROM counted
