SELECT source_file, plate_number, current_offer,
       avg(current_offer) OVER (PARTITION BY scraped_date) AS day_avg_offer,
       count(*) OVER (PARTITION BY plate_number) AS times_seen,
       max(current_offer) OVER (PARTITION BY plate_number) AS final_price
FROM listing_history
QUALIFY scraped_at = max(scraped_at) OVER ()
