-- Each person's orders, spend and location.
-- uses: customer_sales_mart
SELECT customer_unique_id, total_pedidos, total_gasto, estado_cliente, cidade_cliente
FROM customer_sales_mart
