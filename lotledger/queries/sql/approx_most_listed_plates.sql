SELECT plate_number, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM listing_history
GROUP BY plate_number
QUALIFY estimated_rows >= total_rows / 1000
