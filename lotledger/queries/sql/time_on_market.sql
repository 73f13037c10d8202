WITH cases AS (
    SELECT length(number)::INT AS digits,
           (max(scraped_date) - min(scraped_date) + 1)::INT AS days,
           final_day - max(scraped_date) > 3 AS has_left
    FROM ${parts/listings}
    WHERE listing_type = 'fixed_price'
    GROUP BY plate, number, final_day
),
steps AS (
    SELECT digits, step.days, count(*) AS at_risk,
           count(*) FILTER (has_left AND cases.days = step.days) AS exits
    FROM (SELECT DISTINCT digits, days FROM cases) step
    JOIN cases USING (digits)
    WHERE cases.days >= step.days
    GROUP BY digits, step.days
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY digits ORDER BY days) AS survival FROM steps
