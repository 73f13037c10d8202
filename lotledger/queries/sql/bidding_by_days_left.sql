WITH shares AS (
    SELECT days_left,
           max(current_offer) / max(max(current_offer)) OVER (PARTITION BY plate, end_date) AS share
    FROM ${parts/finished_offers}
    WHERE days_left >= 0
    GROUP BY plate, end_date, days_left
)
SELECT days_left, count(*) AS auctions, avg(share) AS mean_share, median(share) AS median_share
FROM shares
GROUP BY days_left
