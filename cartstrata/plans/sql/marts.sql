-- A mart for each version of the orders.
-- uses: owned_orders, kept_customers, typed_items, silver_products
WITH lines AS (
    SELECT version, customer_unique_id, order_id, product_category_name,
           order_purchase_timestamp AS purchased, coalesce(item_total, 0) AS spend,
           max(purchased) OVER (PARTITION BY version) AS latest,
           floor((epoch_us(order_delivered_customer_date) - epoch_us(purchased)) / 86400e6) AS days
    FROM owned_orders
    LEFT JOIN typed_items USING (order_id)
    LEFT JOIN silver_products USING (product_id)
), favourite AS (
    SELECT version, customer_unique_id, product_category_name AS categoria_mais_comprada
    FROM lines
    WHERE product_category_name IS NOT NULL
    GROUP BY version, customer_unique_id, product_category_name
    QUALIFY row_number() OVER (
        PARTITION BY version, customer_unique_id ORDER BY sum(spend) DESC, product_category_name
    ) = 1
)
SELECT version, customer_unique_id, customer_state AS estado_cliente,
       customer_city AS cidade_cliente, count(DISTINCT order_id)::INT AS total_pedidos,
       sum(spend) AS total_gasto, min(purchased) AS data_primeira_compra,
       max(purchased) AS data_ultima_compra,
       floor((epoch_us(max(latest)) - epoch_us(max(purchased))) / 86400e6)::INT
           AS dias_desde_ultima_compra,
       avg(days) AS avg_delivery_time_days, categoria_mais_comprada
FROM lines
JOIN kept_customers USING (customer_unique_id)
LEFT JOIN favourite USING (version, customer_unique_id)
GROUP BY ALL
