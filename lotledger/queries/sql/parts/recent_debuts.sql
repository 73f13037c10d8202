-- The fixed-price plates that first showed on the second site 18 to 47 days before the last day.
SELECT plate, min(scraped_date) AS first_date, max(scraped_date) < first_date + 14 AS quick
FROM ${parts/listings}
WHERE listing_type = 'fixed_price' AND starting_price > 0 AND is_side
GROUP BY plate, final_day
HAVING first_date > (SELECT min(scraped_date) FROM listing_history)
   AND first_date BETWEEN final_day - 47 AND final_day - 18
