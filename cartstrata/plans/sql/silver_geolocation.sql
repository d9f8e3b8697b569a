-- One row per zip prefix.
-- uses: kept_geolocation
SELECT * EXCLUDE (file_pos) FROM kept_geolocation
