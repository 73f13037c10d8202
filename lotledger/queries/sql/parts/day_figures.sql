-- The daily summary of the table `summarized`.
SELECT scraped_date,
       count(*) AS rows_count,
       count(DISTINCT plate_number) AS unique_plates,
       count(*) FILTER (listing_type = 'auction') AS auction_rows,
       count(*) FILTER (listing_type = 'fixed_price') AS fixed_price_rows,
       avg(current_offer) AS avg_current_offer,
       max(current_offer) AS max_current_offer
FROM summarized
GROUP BY ALL
