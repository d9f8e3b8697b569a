-- Each price as text and typed.
-- uses: item_rows
SELECT file_pos, raw.price AS delivered, item_rows.price::DOUBLE AS cleaned
FROM raw_order_items AS raw JOIN item_rows USING (file_pos)
