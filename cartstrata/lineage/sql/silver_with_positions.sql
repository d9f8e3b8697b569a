-- Silver customers with their positions in the export.
-- uses: kept_customers, cleaned_zips
SELECT kept_customers.* REPLACE (cleaned AS customer_zip_code_prefix)
FROM kept_customers JOIN cleaned_zips USING (file_pos)
