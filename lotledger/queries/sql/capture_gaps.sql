WITH seen AS (SELECT DISTINCT feed, scraped_date AS day, final_day FROM ${parts/listings}),
expected AS (
    SELECT feed, unnest(generate_series(min(day), final_day, INTERVAL 1 DAY))::DATE AS day, final_day
    FROM seen
    GROUP BY feed, final_day
),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INT AS gap
    FROM (SELECT * FROM expected EXCEPT SELECT * FROM seen)
)
SELECT feed, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
       bool_or(day = final_day) AS is_open
FROM missing
GROUP BY feed, gap
