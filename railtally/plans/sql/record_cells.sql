-- uses: ridership_header_roles
SELECT file_id, line_id, row_no, position, role, hour_of_day, usable, coalesce(cells[position], '') AS cell
FROM ridership_rows JOIN ridership_header_roles USING (file_id) JOIN ridership_files USING (file_id)
