-- Kept items with typed values.
-- uses: item_rows
SELECT * EXCLUDE (file_pos, is_kept) FROM item_rows WHERE is_kept
