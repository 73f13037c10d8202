SELECT scraped_date, max(price) AS max_offer FROM ${parts/listings} GROUP BY ALL
