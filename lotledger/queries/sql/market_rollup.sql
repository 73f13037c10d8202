SELECT coalesce(of_month, 'ALL') AS month, coalesce(of_layout, 'ALL') AS layout,
       coalesce(of_type, 'ALL') AS listing_type,
       count(*) AS rows_count, count(DISTINCT plate) AS unique_plates,
       avg(price) AS avg_price, max(price) AS max_price
FROM (
    SELECT strftime(scraped_date, '%Y-%m') AS of_month, if(is_side, 'B', 'A') AS of_layout,
           listing_type AS of_type, plate, price
    FROM ${parts/listings}
)
GROUP BY CUBE (of_month, of_layout, of_type)
HAVING rows_count > 0
