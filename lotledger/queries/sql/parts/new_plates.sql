-- The auctioned plates that came in the last 30 days and are gone again.
SELECT plate, max(current_offer) AS final_price
FROM ${parts/listings}
WHERE number <> ''
GROUP BY plate, final_day
HAVING final_price > 0 AND min(scraped_date) > final_day - 30 AND max(scraped_date) < final_day
