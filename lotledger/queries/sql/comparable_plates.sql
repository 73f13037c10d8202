WITH plates AS (
    SELECT plate, length(number) AS digits, number::BIGINT AS value,
           max(current_offer) AS final_price, bool_or(scraped_date = final_day) AS on_offer
    FROM ${parts/listings}
    WHERE length(number) BETWEEN 1 AND 9
    GROUP BY plate, number
)
SELECT target.plate,
       (row_number() OVER (PARTITION BY target.plate
                           ORDER BY abs(target.value - sold.value), sold.plate))::INT AS position,
       sold.plate AS comparable, abs(target.value - sold.value) AS distance, sold.final_price
FROM plates target
JOIN plates sold USING (digits)
WHERE target.on_offer AND NOT sold.on_offer AND sold.final_price IS NOT NULL
QUALIFY position <= 5
