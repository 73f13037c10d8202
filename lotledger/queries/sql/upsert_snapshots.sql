WITH loaded AS ${build_snapshots}
SELECT * FROM loaded
UNION ALL
SELECT * FROM listing_history WHERE source_file NOT IN (SELECT source_file FROM loaded)
