SELECT row_number() OVER (ORDER BY scraped_at, plate_number, source_file) AS position,
       * REPLACE (nullif(time_to_go_label, '') AS time_to_go_label)
FROM listing_history
