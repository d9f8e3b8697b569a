-- Each person's spend.
-- uses: customer_sales_mart
SELECT customer_unique_id, total_gasto
FROM customer_sales_mart
