-- One row per spelling of a category.
-- uses: kept_translation
SELECT * EXCLUDE (file_pos) FROM kept_translation
