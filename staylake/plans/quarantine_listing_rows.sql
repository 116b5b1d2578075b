-- Lines that fail typing, with the first bad field.
SELECT source_file, listing_id, month_year, reason, raw_value
FROM typed_listing_rows
WHERE reason IS NOT NULL
