SELECT DISTINCT ON (source_file, plate_number) * EXCLUDE (export_id, downloaded_at, line_no), export_id
FROM ${parts/downloaded_records}
WHERE COLUMNS('^(plate_number|listing_type|source_file|scraped_at|scraped_date)$') IS NOT NULL
ORDER BY downloaded_at DESC, export_id DESC, line_no
