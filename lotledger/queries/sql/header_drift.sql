WITH variants AS (
    SELECT array_to_string(header, ',') AS header, count(*) AS files,
           min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
           ['plate_number', 'starting_price', 'min_increment', 'current_offer', 'time_to_go',
            'offers_number'] AS known
    FROM ${parts/capture_lines}
    WHERE line_no = 0
    GROUP BY 1
)
SELECT * EXCLUDE (known),
       list_sort([name FOR name IN known IF NOT list_contains(string_split(header, ','), name)])
           AS absent_columns,
       list_sort(list_distinct(
           [name FOR name IN string_split(header, ',') IF NOT list_contains(known, name)]))
           AS unknown_columns
FROM variants
