-- Orders joined to customers, items and products, with decimal amounts.
-- uses: typed_orders, kept_customers, typed_items, silver_products
SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_item_id, product_id,
       seller_id, product_category_name, price, freight_value,
       coalesce(item_total, 0) AS valor_total_item
FROM typed_orders
LEFT JOIN kept_customers USING (customer_id)
LEFT JOIN typed_items USING (order_id)
LEFT JOIN silver_products USING (product_id)
