WITH records AS (SELECT * EXCLUDE (source_file), source_file AS source_path FROM ${read_raw_snapshots})
SELECT * FROM ${parts/cleaned_records}
