WITH days AS (
    SELECT plate, scraped_date, final_day, count(*) AS observations, max(price) AS price,
           scraped_date - lag(scraped_date) OVER (PARTITION BY plate ORDER BY scraped_date) AS gap
    FROM ${parts/listings}
    GROUP BY plate, scraped_date, final_day
),
numbered AS (
    SELECT *, (count(*) FILTER (gap IS NULL OR gap > 3)
               OVER (PARTITION BY plate ORDER BY scraped_date))::INT AS spell_no
    FROM days
)
SELECT plate, spell_no, min(scraped_date) AS first_date, max(scraped_date) AS last_date,
       count(*)::INT AS days_seen, sum(observations)::BIGINT AS observations,
       max(price) AS max_price, bool_or(final_day - scraped_date <= 3) AS is_open
FROM numbered
GROUP BY plate, spell_no
