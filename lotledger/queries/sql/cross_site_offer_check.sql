WITH offers AS (SELECT * FROM ${parts/listings} WHERE current_offer IS NOT NULL),
a AS (SELECT plate, scraped_at, max(current_offer) AS offer_a FROM offers WHERE NOT is_side GROUP BY ALL)
SELECT source_file, plate_number, current_offer AS offer_b, a.scraped_at AS matched_at, offer_a,
       current_offer::BIGINT - offer_a AS difference
FROM offers b
ASOF JOIN a ON a.plate = b.plate AND b.scraped_at >= a.scraped_at
WHERE is_side AND a.scraped_at >= b.scraped_at - INTERVAL 24 HOURS
