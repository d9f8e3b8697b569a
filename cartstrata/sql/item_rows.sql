-- Every item row with typed values, and whether it is the first of its key.
-- uses: patterns
SELECT *, coalesce(price, 0) + coalesce(freight_value, 0) AS item_total,
       row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_pos) = 1 AS is_kept
FROM (
    SELECT file_pos, order_id, order_item_id, product_id, seller_id,
           CASE WHEN regexp_full_match(shipping_limit_date, a_time)
                THEN TRY_CAST(trim(shipping_limit_date) AS TIMESTAMP) END AS shipping_limit_date,
           CASE WHEN regexp_full_match(COLUMNS('price|freight_value'), a_number)
                THEN TRY_CAST(COLUMNS('price|freight_value') AS DECIMAL(28, 6)) END
    FROM raw_order_items, patterns
)
