-- The saved pages, and whether each is an outage.
SELECT *, NOT coalesce(regexp_matches(html, 'tabContent|CARPLATESLIST'), false) AS is_outage
FROM saved_pages
