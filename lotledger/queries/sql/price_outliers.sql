SELECT source_file, plate_number, price,
       median(price::DOUBLE) OVER (PARTITION BY plate) AS median_price,
       if(price > median_price, 'high', 'low') AS direction
FROM ${parts/listings}
QUALIFY median_price > 0 AND (price > 10 * median_price OR price < median_price / 10)
