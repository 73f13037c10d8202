SELECT (SELECT count(*) FROM raw_listings) AS rows_read,
       count(*) AS rows_count,
       count(DISTINCT plate_number) AS plates_count,
       count(DISTINCT scraped_at) AS snapshots_count
FROM ${build_snapshots}
