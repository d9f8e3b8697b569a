-- Foreign keys of kept rows that point nowhere.
-- uses: kept_orders, kept_customers, kept_items, kept_payments, kept_reviews, kept_sellers
-- uses: silver_products, kept_translation, kept_geolocation
SELECT relationship, count(found) AS child_rows, child_rows - count(value) AS null_rows,
       count(value) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS orphan_keys
FROM unnest([
    'orders_customers', 'items_orders', 'payments_orders', 'reviews_orders', 'items_products',
    'items_sellers', 'products_translation', 'sellers_geolocation'
]) AS listed(relationship)
LEFT JOIN (
    SELECT relationship, value, coalesce(has_parent, false) AS found
    FROM (
        SELECT 'orders_customers', customer_id,
               customer_id IN (SELECT customer_id FROM kept_customers) FROM kept_orders
        UNION ALL
        SELECT 'items_orders', order_id,
               order_id IN (SELECT order_id FROM kept_orders) FROM kept_items
        UNION ALL
        SELECT 'payments_orders', order_id,
               order_id IN (SELECT order_id FROM kept_orders) FROM kept_payments
        UNION ALL
        SELECT 'reviews_orders', order_id,
               order_id IN (SELECT order_id FROM kept_orders) FROM kept_reviews
        UNION ALL
        SELECT 'items_products', product_id,
               product_id IN (SELECT product_id FROM silver_products) FROM kept_items
        UNION ALL
        SELECT 'items_sellers', seller_id,
               seller_id IN (SELECT seller_id FROM kept_sellers) FROM kept_items
        UNION ALL
        SELECT 'products_translation', product_category_name,
               product_category_name IN (SELECT product_category_name FROM kept_translation)
        FROM silver_products
        UNION ALL
        SELECT 'sellers_geolocation', seller_zip_code_prefix,
               seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM kept_geolocation)
        FROM kept_sellers
    ) AS children(relationship, value, has_parent)
) USING (relationship)
GROUP BY relationship
