SELECT file_id, generate_subscripts(header_cells, 1)::INT AS position, unnest(header_cells) AS header_cell
FROM ridership_files
