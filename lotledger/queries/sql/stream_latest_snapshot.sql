SELECT * FROM listing_history QUALIFY rank() OVER (ORDER BY scraped_at DESC) = 1
