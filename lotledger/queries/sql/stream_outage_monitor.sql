SELECT layout, date_trunc('hour', captured_at) AS hour_start, count(*) AS page_count,
       count(*) FILTER (is_outage) AS outage_pages, outage_pages / page_count AS outage_share,
       count(DISTINCT feed) FILTER (is_outage) AS feeds_down
FROM ${parts/page_states}
GROUP BY 1, 2
