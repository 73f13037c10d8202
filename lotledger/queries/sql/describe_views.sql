WITH days AS ${daily_summary},
newest AS (
    SELECT * FROM listing_history WHERE scraped_at = (SELECT max(scraped_at) FROM listing_history)
), history_columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS position,
           unnest(types) AS data_type
    FROM (
        SELECT ['plate_number', 'starting_price', 'min_increment', 'current_offer', 'offers_number',
                'time_to_go_label', 'time_to_go_seconds', 'listing_type', 'source_file',
                'scraped_at', 'scraped_date'] AS names,
               ['string', 'int', 'int', 'int', 'int', 'string', 'int', 'string', 'string',
                'timestamp_ntz', 'date'] AS types
    )
), summary_columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS position,
           unnest(types) AS data_type
    FROM (
        SELECT ['scraped_date', 'rows_count', 'unique_plates', 'auction_rows', 'fixed_price_rows',
                'avg_current_offer', 'max_current_offer'] AS names,
               ['date', 'bigint', 'bigint', 'bigint', 'bigint', 'double', 'int'] AS types
    )
), filled AS (
    SELECT 'snapshots' AS view_name, *
    FROM history_columns JOIN (
        UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM listing_history)
        ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled
    ) USING (column_name)
    UNION ALL
    SELECT 'latest_snapshot', *
    FROM history_columns JOIN (
        UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM newest)
        ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled
    ) USING (column_name)
    UNION ALL
    SELECT 'daily_summary', *
    FROM summary_columns JOIN (
        UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM days)
        ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled
    ) USING (column_name)
)
SELECT view_name, column_name, position::INTEGER AS position, data_type,
       total AS rows_count, total - filled.filled AS null_rows
FROM filled
