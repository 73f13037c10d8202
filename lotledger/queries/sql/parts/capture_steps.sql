-- Every capture but a feed's first, with the capture before it.
SELECT *, lag(source_file) OVER in_order AS previous_file, lag(scraped_at) OVER in_order AS previous_at
FROM (SELECT DISTINCT feed, source_file, scraped_at FROM ${parts/listings})
WINDOW in_order AS (PARTITION BY feed ORDER BY scraped_at, source_file)
QUALIFY previous_file IS NOT NULL
