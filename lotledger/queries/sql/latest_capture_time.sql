SELECT max(scraped_at) AS max_scraped_at FROM listing_history
