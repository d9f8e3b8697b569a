-- Each customer zip before and after cleaning.
SELECT file_pos, customer_zip_code_prefix AS delivered,
       nullif(regexp_extract(delivered, '[0-9]{5}'), '') AS cleaned
FROM raw_customers
