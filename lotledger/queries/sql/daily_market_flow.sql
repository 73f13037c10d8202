WITH seen AS (
    SELECT DISTINCT plate, scraped_date, dense_rank() OVER (ORDER BY scraped_date) AS day_no,
           scraped_date = min(scraped_date) OVER (PARTITION BY plate) AS is_new
    FROM ${parts/listings}
),
yesterday AS (SELECT plate, day_no + 1 AS day_no, true AS was_seen FROM seen)
SELECT max(scraped_date) AS scraped_date,
       count(is_new) AS on_offer,
       count(*) FILTER (is_new) AS new_plates,
       count(*) FILTER (NOT is_new AND was_seen IS NULL) AS returned_plates,
       count(*) FILTER (is_new IS NULL) AS gone_plates
FROM seen FULL JOIN yesterday USING (plate, day_no)
GROUP BY day_no
HAVING on_offer > 0
