SELECT source_file, plate_number, ends_at, end_date
FROM ${parts/listings}
WHERE listing_type = 'auction'
