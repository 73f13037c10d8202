WITH contents AS (
    SELECT source_file, scraped_at,
           list((plate_number, listing_type, starting_price, min_increment, current_offer, offers_number)
                ORDER BY plate_number) AS content
    FROM listing_history
    GROUP BY ALL
)
SELECT step.source_file, step.scraped_at, previous_file, len(later.content) AS listings
FROM ${parts/capture_steps} step
JOIN contents later USING (source_file, scraped_at)
JOIN contents earlier ON earlier.source_file = previous_file AND earlier.scraped_at = previous_at
WHERE later.content IS NOT DISTINCT FROM earlier.content
