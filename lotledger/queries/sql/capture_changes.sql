WITH steps AS ${parts/capture_steps},
listings AS ${parts/listings},
later AS (
    SELECT steps.*, plate_number, listing_type, price, offers_number
    FROM steps JOIN listings USING (source_file, scraped_at)
),
earlier AS (
    SELECT steps.*, plate_number, listing_type, price, offers_number
    FROM steps JOIN listings l ON l.source_file = previous_file AND l.scraped_at = previous_at
)
SELECT feed, source_file, scraped_at, plate_number,
       CASE WHEN e.listing_type IS NULL THEN 'listed'
            WHEN l.listing_type IS NULL THEN 'delisted'
            ELSE 'changed' END AS change,
       e.price AS old_price, l.price AS new_price
FROM later l
FULL JOIN earlier e USING (feed, source_file, scraped_at, plate_number)
WHERE l.listing_type IS DISTINCT FROM e.listing_type
   OR l.price IS DISTINCT FROM e.price
   OR l.offers_number IS DISTINCT FROM e.offers_number
