-- The records of the CSV capture files, each with its file's lower-cased header.
WITH texts AS (SELECT * FROM capture_files WHERE ends_with(file_name, '.csv'))
SELECT *,
       first([lower(coalesce(name, '')) FOR name IN fields])
           OVER (PARTITION BY file_name ORDER BY line_no) AS header
FROM ${parts/csv_lines}
