WITH ended AS (
    SELECT feed, end_date, coalesce(bool_or(offers_number > 0), false) AS has_bids,
           last(current_offer ORDER BY scraped_at, current_offer) AS closing_offer
    FROM ${parts/finished_offers}
    GROUP BY feed, plate, end_date
)
SELECT feed, date_trunc('week', end_date)::DATE AS week_start, count(*) AS auctions,
       count(*) FILTER (has_bids) AS with_bids, with_bids / auctions AS sell_through,
       sum(if(has_bids, closing_offer, 0))::BIGINT AS proceeds
FROM ended
GROUP BY 1, 2
