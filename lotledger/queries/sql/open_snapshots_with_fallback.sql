SELECT * EXCLUDE (downloaded_at, line_no) FROM ${parts/downloaded_records}
