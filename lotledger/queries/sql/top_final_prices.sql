SELECT (row_number() OVER (ORDER BY final_price DESC NULLS LAST, plate_number))::INT AS position, *
FROM ${final_prices}
QUALIFY position <= 120
