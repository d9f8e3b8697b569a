-- Price plus freight of each item row.
-- uses: item_rows
SELECT file_pos, COLUMNS('price|freight_value|item_total')::DOUBLE FROM item_rows
