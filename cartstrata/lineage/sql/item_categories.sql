-- Items with their category.
-- uses: typed_items, silver_products
SELECT product_id, order_id, order_item_id, seller_id,
       COLUMNS('price|freight_value|item_total')::DOUBLE, product_category_name
FROM typed_items LEFT JOIN silver_products USING (product_id)
