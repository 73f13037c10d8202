SELECT page_id, url, feed, layout, captured_at, captured_at::DATE AS capture_date,
       sha256(html) AS html_sha256
FROM saved_pages
