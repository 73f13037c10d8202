WITH loaded AS ${build_snapshots},
summarized AS ${upsert_snapshots},
touched AS (
    SELECT scraped_date FROM loaded
    UNION
    SELECT scraped_date FROM listing_history WHERE source_file IN (SELECT source_file FROM loaded)
)
SELECT *, scraped_date IN (SELECT scraped_date FROM touched) AS refreshed
FROM ${parts/day_figures}
