-- The share of its rise that each finished auction had reached five and two days before its end.
WITH auctions AS (
    SELECT plate, end_date, min(current_offer) AS lowest, max(current_offer) AS highest,
           max(current_offer) FILTER (days_left >= 5) AS offer_5,
           max(current_offer) FILTER (days_left >= 2) AS offer_2
    FROM ${parts/finished_offers}
    GROUP BY plate, end_date
)
SELECT plate, end_date, (offer_5 - lowest) / (highest - lowest) AS rise_5,
       (offer_2 - lowest) / (highest - lowest) AS rise_2
FROM auctions
WHERE highest > lowest AND offer_5 IS NOT NULL
