-- Each kept item with the numbers of its person, product, seller and day.
-- uses: typed_items, typed_orders, account_owners, kept_customers, kept_sellers, silver_products
WITH persons AS (
    SELECT customer_unique_id, customer_state, row_number() OVER (ORDER BY file_pos) AS number
    FROM kept_customers WHERE customer_unique_id IS NOT NULL
), products AS (
    SELECT product_id, row_number() OVER (ORDER BY file_pos) AS number
    FROM kept_products WHERE product_id IS NOT NULL
), sellers AS (
    SELECT seller_id, seller_state, row_number() OVER (ORDER BY file_pos) AS number
    FROM kept_sellers WHERE seller_id IS NOT NULL
)
SELECT order_id, order_item_id, coalesce(persons.number, 0) AS customer_key,
       coalesce(products.number, 0) AS product_key, coalesce(sellers.number, 0) AS seller_key,
       coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INT, 0) AS date_key,
       price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, persons.customer_state,
       product_category_name, seller_state
FROM typed_items
LEFT JOIN typed_orders USING (order_id)
LEFT JOIN account_owners USING (customer_id)
LEFT JOIN persons USING (customer_unique_id)
LEFT JOIN products USING (product_id)
LEFT JOIN silver_products USING (product_id)
LEFT JOIN sellers USING (seller_id)
