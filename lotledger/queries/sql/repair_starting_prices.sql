WITH layout_a AS (
    SELECT *, count(*) FILTER (listing_type = 'auction') OVER (PARTITION BY source_path) AS auctions
    FROM (SELECT DISTINCT * FROM ${parts/staged_records} WHERE NOT contains(source_file, '_side_'))
)
SELECT shown.source_path, shown.row_pos, shown.raw_plate AS plate_number,
       shown.starting_price AS stored_price, own.starting_price AS repaired_price
FROM layout_a shown
LEFT JOIN layout_a own
  ON own.source_path = shown.source_path
 AND own.row_pos = if(shown.row_pos <= shown.auctions, 2 * shown.row_pos - 1, shown.row_pos + shown.auctions)
