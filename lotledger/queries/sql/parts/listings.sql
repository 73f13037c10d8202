-- The history with the terms that reports share: price, bare plate, feed, site and auction end.
SELECT *,
       CASE WHEN ends_at IS NOT NULL THEN ends_at::DATE
            WHEN regexp_full_match(time_to_go_label, '\d\d\.\d\d\.\d{4}')
                 AND NOT ends_with(time_to_go_label, '0000')
            THEN try_strptime(time_to_go_label, '%d.%m.%Y')::DATE END AS end_date,
       regexp_extract(plate, '\d*$') AS number,
       (SELECT max(scraped_date) FROM listing_history) AS final_day
FROM (
    SELECT *,
           coalesce(current_offer, starting_price) AS price,
           regexp_replace(replace(upper(plate_number), ' ', ''), '^ZZ', '') AS plate,
           regexp_replace(source_file, '(?s)_\d.*', '') AS feed,
           contains(source_file, '_side_') AS is_side,
           CASE WHEN regexp_full_match(time_to_go_label, '\d{1,4} giorn[oi] \d\d:\d\d:\d\d')
                THEN scraped_at
                     + to_days(split_part(time_to_go_label, ' ', 1)::INT)
                     + to_hours(time_to_go_label[-8:-7]::INT)
                     + to_minutes(time_to_go_label[-5:-4]::INT)
                     + to_seconds(time_to_go_label[-2:]::INT) END AS ends_at
    FROM listing_history
)
