-- The auctions that ended in the last 30 days and were seen three or more days before their end.
SELECT plate, end_date, max(current_offer) FILTER (days_left >= 3) AS early_offer,
       max(current_offer) AS final_offer
FROM ${parts/finished_offers}
WHERE end_date > final_day - 30
GROUP BY plate, end_date
HAVING early_offer IS NOT NULL
