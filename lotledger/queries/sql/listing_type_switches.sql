WITH days AS (
    SELECT plate, scraped_date AS switch_date,
           if(bool_or(listing_type = 'auction'), 'auction', 'fixed_price') AS new_type,
           max(price) AS new_price
    FROM ${parts/listings}
    GROUP BY plate, scraped_date
)
SELECT *, lag(switch_date) OVER in_order AS previous_date, lag(new_price) OVER in_order AS old_price
FROM days
WINDOW in_order AS (PARTITION BY plate ORDER BY switch_date)
QUALIFY new_type <> lag(new_type) OVER in_order
