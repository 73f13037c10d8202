SELECT feed, source_file, plate_number, listing_type, scraped_at, price,
       (final_day - scraped_date)::INT AS age_days
FROM ${parts/listings}
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY feed)
