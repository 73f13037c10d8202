WITH texts AS (
    SELECT if(regexp_matches(source_path, '_side_[^/\\]*$'), 'B', 'A') AS layout,
           unnest(['starting_price', 'min_increment', 'current_offer', 'offers_number']) AS field,
           unnest([starting_price, min_increment, current_offer, offers_number]) AS shown
    FROM raw_listings
)
SELECT layout, field,
       CASE WHEN regexp_full_match(coalesce(shown, ''), '(?i)\p{Zs}*(N/A|NA|NULL|NONE)?\p{Zs}*')
                 THEN 'missing'
            WHEN NOT regexp_matches(shown, '\d') THEN 'no_digits'
            WHEN try_cast(regexp_replace(shown, '\D', '', 'g') AS INT) IS NULL THEN 'overflow'
            WHEN regexp_matches(shown, '-\d|\d[.,]\d') THEN 'distorted'
            ELSE 'clean' END AS outcome,
       count(*) AS rows_count,
       count(DISTINCT shown) AS distinct_values
FROM texts
GROUP BY ALL
