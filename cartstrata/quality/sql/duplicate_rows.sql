-- The surplus copies of wholly repeated item rows.
SELECT file_pos,
       min(file_pos) OVER (
           PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
                        freight_value
       ) AS first_pos,
       * EXCLUDE (file_pos)
FROM raw_order_items
QUALIFY file_pos > first_pos
