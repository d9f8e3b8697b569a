-- Each person's number of orders.
-- uses: customer_sales_mart
SELECT customer_unique_id, total_pedidos
FROM customer_sales_mart
