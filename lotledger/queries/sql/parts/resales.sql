-- Consecutive sales of a plate in different weeks, with the logarithm of their price ratio.
WITH sales AS (
    SELECT plate, end_date, date_trunc('week', end_date)::DATE AS later,
           ln(max(current_offer)) AS log_price
    FROM ${parts/finished_offers}
    WHERE number <> ''
    GROUP BY plate, end_date
)
SELECT lag(later) OVER in_order AS earlier, later, log_price - lag(log_price) OVER in_order AS gain
FROM sales
WINDOW in_order AS (PARTITION BY plate ORDER BY end_date)
QUALIFY earlier <> later
