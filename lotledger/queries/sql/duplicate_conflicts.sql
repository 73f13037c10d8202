SELECT source_file, plate_number,
       count(*) AS records,
       count(DISTINCT [starting_price, min_increment, current_offer, offers_number]) AS versions,
       first(current_offer ORDER BY row_pos, source_path) AS kept_offer,
       min(current_offer) AS min_offer,
       max(current_offer) AS max_offer
FROM (SELECT DISTINCT * FROM ${parts/staged_records})
WHERE plate_number IS NOT NULL AND scraped_at IS NOT NULL
GROUP BY ALL
HAVING versions > 1
