WITH counted AS (
    SELECT file_name, any_value(header) AS header, max(line_no) AS data_lines,
           count(*) FILTER (len(fields) <> len(header)) AS ragged_lines
    FROM ${parts/capture_lines}
    GROUP BY file_name
),
files AS (SELECT file_name, regexp_extract(file_name, '\d{8}_\d{6}') AS stamp FROM capture_files)
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN stamp < '0001' OR try_strptime(stamp, '%Y%m%d_%H%M%S') IS NULL THEN 'no_stamp'
            WHEN header IS NULL THEN 'empty'
            WHEN NOT list_contains(header, 'plate_number') THEN 'no_plate_column'
            WHEN data_lines = 0 THEN 'header_only'
            WHEN ragged_lines > 0 THEN 'ragged'
            ELSE 'ok' END AS status,
       if(status = 'not_csv', NULL, coalesce(data_lines, 0)) AS records,
       if(status = 'not_csv', NULL, coalesce(ragged_lines, 0)) AS ragged_records
FROM files
LEFT JOIN counted USING (file_name)
