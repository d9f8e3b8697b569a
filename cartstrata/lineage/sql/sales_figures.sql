-- Each person's orders and spend.
-- uses: customer_sales_mart
SELECT customer_unique_id, total_pedidos, total_gasto
FROM customer_sales_mart
