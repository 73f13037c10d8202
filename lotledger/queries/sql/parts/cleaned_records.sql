-- The history that the table `records` gives.
SELECT DISTINCT ON (source_file, plate_number)
       plate_number, starting_price, min_increment, current_offer, offers_number, time_to_go_label,
       time_to_go_seconds, listing_type, source_file, scraped_at, scraped_date
FROM ${parts/parsed_records}
WHERE plate_number IS NOT NULL AND scraped_at IS NOT NULL
ORDER BY row_pos, source_path
