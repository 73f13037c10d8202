SELECT 'metrics' AS panel,
       unnest([1, 2, 3, 4]) AS position,
       unnest(['rows_count', 'unique_plates', 'snapshots_count', 'latest_snapshot']) AS label,
       unnest([rows_count, unique_plates, snapshots_count,
               strftime(latest_snapshot, '%Y%m%d%H%M%S')::BIGINT]) AS value
FROM ${headline_metrics}
UNION ALL
SELECT 'daily_max_offer', (row_number() OVER (ORDER BY scraped_date))::INT, scraped_date::TEXT, max_offer
FROM ${daily_max_offer}
UNION ALL
SELECT 'top_latest_prices', * FROM ${top_latest_prices}
UNION ALL
SELECT 'top_final_prices', * FROM ${top_final_prices}
