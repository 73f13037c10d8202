-- Every row of the table `records`, parsed, with none dropped.
SELECT source_path, row_pos, plate_number AS raw_plate, current_offer AS raw_offer,
       nullif(trim(array_to_string(regexp_extract_all(plate_number, '[0-9A-Za-z ]'), '')), '')
           AS plate_number,
       try_cast(array_to_string(regexp_extract_all(
           COLUMNS('^(starting_price|min_increment|current_offer|offers_number)$'), '\d'), '') AS INT)
           AS "\1",
       nullif(regexp_replace(time_to_go, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS time_to_go_label,
       CASE WHEN has_time THEN try_cast(plural_days * 86400 + clock AS INT) END AS time_to_go_seconds,
       CASE WHEN has_time THEN try_cast(any_days * 86400 + clock AS INT) END AS corrected_seconds,
       if(has_offer, 'auction', 'fixed_price') AS listing_type,
       string_split_regex(source_path, '[/\\]')[-1] AS source_file,
       stamp,
       CASE WHEN stamp >= '0001' THEN try_strptime(stamp, '%Y%m%d_%H%M%S') END AS scraped_at,
       scraped_at::DATE AS scraped_date
FROM (
    SELECT *,
           regexp_extract(source_path, '\d{8}_\d{6}') AS stamp,
           NOT regexp_full_match(time_to_go, '(?i)\p{Zs}*(N/A|NA|NULL|NONE)?\p{Zs}*') AS has_time,
           NOT regexp_full_match(current_offer, '(?i)\p{Zs}*(N/A|NA|NULL|NONE)?\p{Zs}*') AS has_offer,
           ('0' || regexp_extract(time_to_go, '(\d+)\s+giorni', 1))::DOUBLE AS plural_days,
           ('0' || regexp_extract(time_to_go, '(\d+)\s+giorn[oi]', 1))::DOUBLE AS any_days,
           list_dot_product(
               string_split(regexp_extract(time_to_go || ' 0:00:00', '\d{1,2}:\d\d:\d\d'), ':')::DOUBLE[],
               [3600, 60, 1]::DOUBLE[]) AS clock
    FROM records
)
