SELECT source_file, plate_number, end_date, current_offer,
       lag(source_file) OVER in_order AS previous_file,
       lag(current_offer) OVER in_order AS previous_offer
FROM ${parts/listings}
WHERE current_offer IS NOT NULL AND end_date IS NOT NULL
WINDOW in_order AS (PARTITION BY feed, plate_number, end_date ORDER BY scraped_at, source_file)
QUALIFY current_offer < previous_offer
