SELECT digits, count(*) AS plates, min(final_price) AS min_price,
       quantile_cont(final_price::DOUBLE, 0.25) AS p25,
       quantile_cont(final_price::DOUBLE, 0.5) AS p50,
       quantile_cont(final_price::DOUBLE, 0.75) AS p75,
       quantile_cont(final_price::DOUBLE, 0.95) AS p95,
       max(final_price) AS max_price
FROM ${parts/auctioned_plates}
GROUP BY digits
