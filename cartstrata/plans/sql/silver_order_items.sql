-- One row per order item.
-- uses: kept_items
SELECT * EXCLUDE (file_pos) FROM kept_items
