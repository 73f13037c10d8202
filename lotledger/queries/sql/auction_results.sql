SELECT plate, end_date, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(*) AS observations,
       first(current_offer ORDER BY scraped_at, current_offer) AS opening_offer,
       last(current_offer ORDER BY scraped_at, current_offer) AS closing_offer,
       max(offers_number) AS bids,
       CASE WHEN end_date >= final_day THEN 'open'
            WHEN bids IS NULL THEN 'unknown'
            WHEN bids > 0 THEN 'bid'
            ELSE 'no_bids' END AS status
FROM ${parts/listings}
WHERE current_offer IS NOT NULL AND end_date IS NOT NULL
GROUP BY plate, end_date, final_day
