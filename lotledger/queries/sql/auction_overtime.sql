SELECT plate, end_date,
       first(ends_at ORDER BY scraped_at, ends_at) AS first_end,
       last(ends_at ORDER BY scraped_at, ends_at) AS last_end,
       (epoch_us(last_end) - epoch_us(first_end)) // 1000000 AS extra_seconds
FROM ${parts/listings}
WHERE ends_at IS NOT NULL
GROUP BY plate, end_date
HAVING extra_seconds > 60
