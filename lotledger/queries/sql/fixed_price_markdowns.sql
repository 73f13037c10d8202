WITH steps AS (
    SELECT *, row_number() OVER in_order AS place,
           lag(starting_price) OVER in_order - starting_price AS cut
    FROM ${parts/listings}
    WHERE listing_type = 'fixed_price' AND starting_price > 0 AND is_side
    WINDOW in_order AS (PARTITION BY feed, plate_number ORDER BY scraped_at, source_file)
)
SELECT feed, plate_number,
       arg_min(starting_price, place) AS first_price,
       arg_max(starting_price, place) AS last_price,
       count(*) FILTER (cut > 0) AS cuts,
       max(cut) AS largest_cut,
       (arg_min(scraped_date, place) FILTER (cut > 0) - arg_min(scraped_date, place))::INT
           AS days_to_first_cut
FROM steps
GROUP BY feed, plate_number
HAVING cuts > 0
