-- Every bare plate that ever had an offer, with its number and its highest offer.
SELECT plate, number, length(number)::INT AS digits, max(current_offer) AS final_price
FROM ${parts/listings}
WHERE current_offer IS NOT NULL
GROUP BY plate, number
