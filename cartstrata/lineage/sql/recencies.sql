-- Each person's recency.
-- uses: customer_sales_mart
SELECT customer_unique_id, data_ultima_compra, dias_desde_ultima_compra
FROM customer_sales_mart
