-- One row per seller.
-- uses: kept_sellers
SELECT * EXCLUDE (file_pos) FROM kept_sellers
