WITH closes AS (
    SELECT DISTINCT ON (plate, scraped_date) plate, scraped_date, price
    FROM ${parts/listings}
    WHERE price IS NOT NULL
    ORDER BY scraped_at DESC, price DESC
),
days AS (
    SELECT plate,
           unnest(generate_series(min(scraped_date), max(scraped_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM closes
    GROUP BY plate
)
SELECT days.plate, price_date, price, (price_date - scraped_date)::INT AS age_days
FROM days
ASOF JOIN closes ON days.plate = closes.plate AND price_date >= scraped_date
WHERE age_days <= 3
