-- One row per person with a five-digit zip.
-- uses: kept_customers
SELECT * EXCLUDE (file_pos) REPLACE (
    nullif(regexp_extract(customer_zip_code_prefix, '[0-9]{5}'), '') AS customer_zip_code_prefix
)
FROM kept_customers
