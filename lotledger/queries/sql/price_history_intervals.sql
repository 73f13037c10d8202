WITH starts AS (
    SELECT feed, plate_number, listing_type, price, scraped_at,
           row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY feed, plate_number) AS total
    FROM ${parts/listings}
    WINDOW in_order AS (PARTITION BY feed, plate_number ORDER BY scraped_at, source_file)
    QUALIFY listing_type IS DISTINCT FROM lag(listing_type) OVER in_order
         OR price IS DISTINCT FROM lag(price) OVER in_order
)
SELECT feed, plate_number, (row_number() OVER in_order)::INT AS version, listing_type, price,
       scraped_at AS valid_from, lead(scraped_at) OVER in_order AS valid_to,
       coalesce(lead(place) OVER in_order, total + 1) - place AS observations
FROM starts
WINDOW in_order AS (PARTITION BY feed, plate_number ORDER BY place)
