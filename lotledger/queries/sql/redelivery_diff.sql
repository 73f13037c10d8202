WITH loaded AS ${build_snapshots},
both_sides AS (SELECT source_file FROM loaded INTERSECT SELECT source_file FROM listing_history),
compared AS (
    SELECT source_file, plate_number,
           CASE WHEN o.scraped_at IS NULL THEN 'added'
                WHEN n.scraped_at IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           [name FOR name IN [
               if(o.starting_price IS DISTINCT FROM n.starting_price, 'starting_price', ''),
               if(o.min_increment IS DISTINCT FROM n.min_increment, 'min_increment', ''),
               if(o.current_offer IS DISTINCT FROM n.current_offer, 'current_offer', ''),
               if(o.offers_number IS DISTINCT FROM n.offers_number, 'offers_number', ''),
               if(o.time_to_go_label IS DISTINCT FROM n.time_to_go_label, 'time_to_go_label', ''),
               if(o.time_to_go_seconds IS DISTINCT FROM n.time_to_go_seconds, 'time_to_go_seconds', ''),
               if(o.listing_type <> n.listing_type, 'listing_type', ''),
               if(o.scraped_at <> n.scraped_at, 'scraped_at', ''),
               if(o.scraped_date <> n.scraped_date, 'scraped_date', '')]
            IF name <> '' AND o.scraped_at IS NOT NULL AND n.scraped_at IS NOT NULL] AS changed_columns,
           o.current_offer AS old_offer, n.current_offer AS new_offer
    FROM listing_history o
    FULL JOIN loaded n USING (source_file, plate_number)
)
SELECT * FROM compared
WHERE source_file IN (SELECT source_file FROM both_sides)
  AND (change <> 'changed' OR len(changed_columns) > 0)
