WITH corrected AS (
    SELECT staged.* REPLACE (
               regexp_replace(replace(upper(staged.plate_number), ' ', ''), '^ZZ', '') AS plate_number,
               if(contains(source_file, '_side_'), starting_price, repaired_price) AS starting_price),
           CASE WHEN regexp_full_match(time_to_go_label, '\d\d\.\d\d\.\d{4}')
                     AND NOT ends_with(time_to_go_label, '0000')
                THEN try_strptime(time_to_go_label, '%d.%m.%Y')::DATE END AS end_date
    FROM ${parts/staged_records} staged
    LEFT JOIN ${repair_starting_prices} USING (source_path, row_pos)
)
SELECT DISTINCT ON (source_file, plate_number)
       plate_number, starting_price, min_increment, current_offer, offers_number, time_to_go_label,
       if(end_date IS NULL, corrected_seconds, NULL) AS time_to_go_seconds,
       listing_type, source_file, scraped_at, scraped_date, end_date
FROM corrected
WHERE plate_number <> '' AND scraped_at IS NOT NULL
ORDER BY row_pos, source_path
