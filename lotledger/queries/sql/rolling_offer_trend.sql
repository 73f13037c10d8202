WITH calendar AS (
    SELECT unnest(generate_series(min(scraped_date), max(scraped_date), INTERVAL 1 DAY))::DATE
               AS trend_date
    FROM listing_history
),
trend AS (
    SELECT trend_date, count(DISTINCT plate_number) AS unique_plates, count(current_offer) AS offers,
           avg(current_offer) AS avg_offer, max(current_offer) AS max_offer
    FROM calendar
    LEFT JOIN listing_history ON scraped_date BETWEEN trend_date - 6 AND trend_date
    GROUP BY trend_date
)
SELECT *, avg_offer / nullif(lag(avg_offer, 7) OVER (ORDER BY trend_date), 0) AS week_ratio FROM trend
