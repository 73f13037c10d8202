WITH best AS (
    SELECT DISTINCT ON (plate)
           regexp_replace(replace(upper(plate_number), ' ', ''), '^ZZ', '') AS plate,
           current_offer AS final_price,
           if(current_offer IS NULL, NULL, scraped_at) AS first_reached_at
    FROM ${upsert_snapshots}
    ORDER BY current_offer DESC NULLS LAST, scraped_at
)
SELECT (row_number() OVER (ORDER BY final_price DESC NULLS LAST, plate))::INT AS position, *
FROM best
QUALIFY position <= 120
