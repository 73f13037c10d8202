-- The records of every `csv_text` in the table `texts`, numbered from 0, as lists of fields.
SELECT * EXCLUDE (line),
       [nullif(if(starts_with(field, '"'),
                  replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
                  field), '')
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT * EXCLUDE (csv_text),
               [line FOR line IN regexp_extract_all(
                    regexp_replace(csv_text, '^\x{FEFF}', ''),
                    '((?:"(?:[^"]|"")*"?)?[^,\n]*?(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*?)*)(?:\r?\n|$)', 1)
                IF line <> ''] AS lines
        FROM texts
    )
)
