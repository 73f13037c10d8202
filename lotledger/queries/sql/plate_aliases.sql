WITH counted AS (SELECT *, count(*) OVER (PARTITION BY plate_number) AS uses FROM ${parts/listings})
SELECT plate, list_sort(list(DISTINCT plate_number)) AS spellings,
       first(plate_number ORDER BY uses DESC, plate_number) AS main_spelling,
       count(*) AS rows_count, count(DISTINCT is_side) = 2 AS on_both_sites
FROM counted
GROUP BY plate
