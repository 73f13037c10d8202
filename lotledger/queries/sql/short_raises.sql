WITH steps AS (
    SELECT *, current_offer::BIGINT - lag(current_offer) OVER in_order AS rise,
           lag(offers_number) OVER in_order AS bids_before
    FROM ${parts/listings}
    WHERE current_offer IS NOT NULL AND end_date IS NOT NULL AND min_increment > 0
    WINDOW in_order AS (PARTITION BY feed, plate_number, end_date ORDER BY scraped_at, source_file)
)
SELECT source_file, plate_number, end_date, rise,
       (offers_number::BIGINT - greatest(bids_before, 1)) * min_increment AS required_rise
FROM steps
WHERE bids_before IS NOT NULL AND required_rise > greatest(rise, 0)
