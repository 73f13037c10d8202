SELECT count(*) AS rows_count,
       (SELECT count(*) FROM ${final_prices}) AS unique_plates,
       count(DISTINCT scraped_at) AS snapshots_count,
       max(scraped_at) AS latest_snapshot
FROM listing_history
