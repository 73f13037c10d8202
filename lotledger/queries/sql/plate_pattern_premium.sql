WITH medians AS (
    SELECT digits,
           CASE WHEN number = repeat(number[1], digits) THEN 'repeated'
                WHEN number = rpad(number[1], digits, '0') THEN 'round'
                WHEN number = substr('0123456789', number[1]::INT + 1, digits) THEN 'run'
                WHEN number = reverse(number) THEN 'palindrome'
                ELSE 'plain' END AS pattern,
           count(*) AS plates, median(final_price::DOUBLE) AS median_price
    FROM ${parts/auctioned_plates}
    WHERE digits >= 3
    GROUP BY 1, 2
)
SELECT medians.*, medians.median_price / nullif(plain.median_price, 0) AS premium
FROM medians
LEFT JOIN medians plain ON plain.digits = medians.digits AND plain.pattern = 'plain'
