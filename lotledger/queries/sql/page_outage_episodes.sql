WITH counted AS (
    SELECT *,
           count(*) FILTER (NOT is_outage) OVER in_order AS working_pages,
           row_number() OVER in_order AS place,
           lead(captured_at) OVER in_order AS next_at
    FROM ${parts/page_states}
    WINDOW in_order AS (PARTITION BY feed ORDER BY captured_at, page_id)
)
SELECT feed,
       first(page_id ORDER BY place) AS first_page_id,
       min(captured_at) AS started_at,
       max(captured_at) AS last_failed_at,
       count(*) AS failed_pages,
       last(next_at ORDER BY place) AS recovered_at
FROM counted
WHERE is_outage
GROUP BY feed, working_pages
