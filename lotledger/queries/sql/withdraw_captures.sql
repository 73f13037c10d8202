WITH captures AS (
    SELECT DISTINCT source_file, scraped_at,
           regexp_replace(source_file, '(?s)_[0-9].*', '') AS feed
    FROM listing_history
), copies AS (
    SELECT source_file
    FROM captures
    QUALIFY row_number() OVER (
        PARTITION BY feed, scraped_at ORDER BY length(source_file), source_file
    ) > 1
)
SELECT *, source_file IN (FROM copies) AS withdrawn FROM listing_history
