-- uses: classified_days
SELECT * EXCLUDE (baseline) FROM classified_days
