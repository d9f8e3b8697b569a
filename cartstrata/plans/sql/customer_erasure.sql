-- The rows of each stored table before and after the persons away for over a year are erased.
-- uses: exact_mart, kept_customers, kept_orders, kept_items, kept_products
-- uses: kept_payments, kept_reviews
WITH leaving AS (
    SELECT customer_unique_id FROM exact_mart WHERE dias_desde_ultima_compra > 365
), closed AS (
    SELECT customer_id FROM raw_customers SEMI JOIN leaving USING (customer_unique_id)
    EXCEPT
    SELECT customer_id FROM raw_customers ANTI JOIN leaving USING (customer_unique_id)
    WHERE customer_unique_id IS NOT NULL
), placed AS (
    SELECT order_id FROM kept_orders SEMI JOIN closed USING (customer_id)
), stored (layer, table_name, person, account, order_id) AS (
    SELECT 'gold', 'dm_vendas_clientes', customer_unique_id, NULL, NULL FROM exact_mart
    UNION ALL SELECT 'bronze', 'raw_customers', customer_unique_id, customer_id, NULL
              FROM raw_customers
    UNION ALL SELECT 'silver', 'raw_customers', customer_unique_id, customer_id, NULL
              FROM kept_customers
    UNION ALL SELECT 'bronze', 'raw_orders', NULL, customer_id, order_id FROM raw_orders
    UNION ALL SELECT 'silver', 'raw_orders', NULL, customer_id, order_id FROM kept_orders
    UNION ALL SELECT 'bronze', 'raw_order_items', NULL, NULL, order_id FROM raw_order_items
    UNION ALL SELECT 'silver', 'raw_order_items', NULL, NULL, order_id FROM kept_items
    UNION ALL SELECT 'bronze', 'raw_payments', NULL, NULL, order_id FROM raw_payments
    UNION ALL SELECT 'silver', 'raw_payments', NULL, NULL, order_id FROM kept_payments
    UNION ALL SELECT 'bronze', 'raw_reviews', NULL, NULL, order_id FROM raw_reviews
    UNION ALL SELECT 'silver', 'raw_reviews', NULL, NULL, order_id FROM kept_reviews
    UNION ALL SELECT 'bronze', 'raw_products', NULL, NULL, NULL FROM raw_products
    UNION ALL SELECT 'silver', 'raw_products', NULL, NULL, NULL FROM kept_products
), marked AS (
    SELECT layer, table_name,
           (person IN (FROM leaving) OR account IN (FROM closed) OR order_id IN (FROM placed))
               IS TRUE AS goes
    FROM stored
), listed AS (
    SELECT layer, unnest([
        'raw_customers', 'raw_orders', 'raw_order_items', 'raw_payments', 'raw_reviews',
        'raw_products'
    ]) AS table_name
    FROM (VALUES ('bronze'), ('silver')) AS layers (layer)
    UNION ALL SELECT 'gold', 'dm_vendas_clientes'
)
SELECT layer, table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS rows_erased,
       count(*) FILTER (NOT goes) AS rows_after
FROM listed LEFT JOIN marked USING (layer, table_name)
GROUP BY ALL
