-- Orders with their items.
-- uses: typed_orders, typed_items
SELECT order_id, order_purchase_timestamp, order_item_id, product_id,
       item_total::DOUBLE AS item_total
FROM typed_orders LEFT JOIN typed_items USING (order_id)
