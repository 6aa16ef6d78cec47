WITH named AS (
    SELECT *, regexp_extract(file_name, '[0-9]{8}') AS digits FROM ridership_files
), dated AS (
    SELECT *, if(digits[1:4] <> '0000', try_cast(format('{}-{}-{}', digits[1:4], digits[5:6], digits[7:8]) AS DATE), NULL) AS as_of_date
    FROM named
), marked AS (
    SELECT *, strftime(as_of_date, '%Y-%m') AS period, as_of_date IS NOT NULL AND ends_with(file_name, '.csv') AS candidate
    FROM dated
)
SELECT file_id, line_id, as_of_date, period, candidate,
       candidate AND NOT EXISTS (
           SELECT 1 FROM marked better
           WHERE better.candidate AND better.line_id = f.line_id AND better.period = f.period
             AND (better.as_of_date, better.received_at, better.file_id) > (f.as_of_date, f.received_at, f.file_id)
       ) AS chosen
FROM marked f
