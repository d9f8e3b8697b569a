-- Each person's orders, spend and delivery time.
-- uses: customer_sales_mart
SELECT customer_unique_id, total_pedidos, total_gasto, avg_delivery_time_days
FROM customer_sales_mart
