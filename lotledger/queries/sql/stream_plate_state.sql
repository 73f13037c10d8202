SELECT plate_number,
       min(scraped_at) OVER same_plate AS first_seen, scraped_at AS last_seen,
       count(*) OVER same_plate AS observations, max(current_offer) OVER same_plate AS final_price,
       source_file AS last_file, listing_type, price
FROM ${parts/listings}
WINDOW same_plate AS (PARTITION BY plate_number)
QUALIFY row_number() OVER (PARTITION BY plate_number ORDER BY scraped_at DESC, source_file DESC) = 1
