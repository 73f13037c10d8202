WITH records AS (SELECT * FROM raw_listings)
SELECT * FROM ${parts/cleaned_records}
