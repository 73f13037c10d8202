WITH listings AS ${parts/listings}
SELECT a.source_file AS file_a, a.plate_number AS plate_a, a.current_offer AS offer_a,
       b.source_file AS file_b, b.plate_number AS plate_b, b.current_offer AS offer_b
FROM listings a
JOIN listings b ON b.feed = a.feed || '_side' AND b.plate = a.plate
WHERE abs(epoch_us(a.scraped_at) - epoch_us(b.scraped_at)) <= 12 * 3600e6
  AND a.current_offer <> b.current_offer
