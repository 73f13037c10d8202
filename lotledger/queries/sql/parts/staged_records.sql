-- The staged records, parsed.
WITH records AS (SELECT * FROM raw_listings)
SELECT * FROM ${parts/parsed_records}
