WITH listings AS ${parts/listings},
captures AS (SELECT DISTINCT feed, source_file, scraped_at FROM listings),
mondays AS (
    SELECT unnest(generate_series(date_trunc('week', min(scraped_at))::TIMESTAMP, max(scraped_at),
                                  INTERVAL 7 DAYS)) AS cut_off
    FROM captures
),
standing AS (
    SELECT DISTINCT ON (cut_off, feed) cut_off::DATE AS as_of, source_file, scraped_at
    FROM mondays JOIN captures ON scraped_at <= cut_off
    ORDER BY scraped_at DESC, source_file DESC
)
SELECT as_of, feed, plate_number, listing_type, scraped_at, price
FROM standing JOIN listings USING (source_file, scraped_at)
