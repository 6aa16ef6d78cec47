-- uses: file_counts
SELECT * EXCLUDE (file_id, chosen) FROM file_counts WHERE chosen
