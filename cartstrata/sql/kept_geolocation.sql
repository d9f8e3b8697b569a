-- The first row of each natural key.
SELECT * FROM raw_geolocation
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY file_pos) = 1
