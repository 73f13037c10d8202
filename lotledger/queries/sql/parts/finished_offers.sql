-- Positive offers of auctions that ended before the history's last day.
SELECT *, (end_date - scraped_date)::INT AS days_left
FROM ${parts/listings}
WHERE current_offer > 0 AND end_date < final_day
