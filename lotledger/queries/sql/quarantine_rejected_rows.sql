WITH judged AS (
    SELECT *,
           CASE WHEN stamp = '' THEN 'no_stamp'
                WHEN scraped_at IS NULL THEN 'bad_stamp'
                WHEN plate_number IS NULL THEN 'no_plate' END AS fault,
           row_number() OVER (PARTITION BY source_file, plate_number, fault
                              ORDER BY row_pos, source_path) AS place
    FROM ${parts/staged_records}
)
SELECT source_path, row_pos, raw_plate AS plate_number, raw_offer AS current_offer,
       coalesce(fault, 'duplicate') AS reason
FROM judged
WHERE fault IS NOT NULL OR place > 1
