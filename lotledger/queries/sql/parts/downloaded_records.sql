-- The typed records of all downloaded exports.
WITH texts AS (SELECT * FROM merged_exports),
lines AS (
    SELECT *, [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS INT), NULL) FOR f IN fields] AS ints
    FROM ${parts/csv_lines}
)
SELECT export_id, downloaded_at, line_no,
       fields[1] AS plate_number, ints[2] AS starting_price, ints[3] AS min_increment,
       ints[4] AS current_offer, ints[5] AS offers_number, fields[6] AS time_to_go_label,
       ints[7] AS time_to_go_seconds, fields[8] AS listing_type, fields[9] AS source_file,
       CASE WHEN regexp_full_match(fields[10], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(fields[10] AS TIMESTAMP) END AS scraped_at,
       CASE WHEN regexp_full_match(fields[11], '\d{4}-\d\d-\d\d')
            THEN try_cast(fields[11] AS DATE) END AS scraped_date
FROM lines
WHERE line_no > 0
