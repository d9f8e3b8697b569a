-- Each shipping limit as text and typed.
-- uses: item_rows
SELECT file_pos, raw.shipping_limit_date AS delivered, item_rows.shipping_limit_date AS cleaned
FROM raw_order_items AS raw JOIN item_rows USING (file_pos)
