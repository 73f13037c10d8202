SELECT (row_number() OVER (ORDER BY price DESC NULLS LAST, plate_number))::INT AS position, *
FROM ${latest_prices}
QUALIFY position <= 15
