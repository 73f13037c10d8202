WITH gaps AS (
    SELECT *, scraped_at - lag(scraped_at) OVER (PARTITION BY plate ORDER BY scraped_at) AS gap
    FROM ${parts/listings}
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 96 HOURS)
                  OVER (PARTITION BY plate ORDER BY scraped_at) AS stay
    FROM gaps
)
SELECT plate, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(*) AS observations, max(current_offer) AS max_offer
FROM numbered
GROUP BY plate, stay
