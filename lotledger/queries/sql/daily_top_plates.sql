WITH ranked AS (
    SELECT scraped_date, plate, max(price) AS day_price,
           row_number() OVER (PARTITION BY scraped_date ORDER BY day_price DESC, plate) AS place
    FROM ${parts/listings}
    WHERE price IS NOT NULL
    GROUP BY scraped_date, plate
)
SELECT today.scraped_date, today.place::INT AS position, today.plate, today.day_price AS price,
       yesterday.place AS previous_position
FROM ranked today
LEFT JOIN ranked yesterday
  ON yesterday.plate = today.plate AND yesterday.scraped_date = today.scraped_date - 1
WHERE today.place <= 15
