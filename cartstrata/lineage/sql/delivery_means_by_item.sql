-- Each person's mean delivery days over their items.
-- uses: customer_sales_mart
SELECT customer_unique_id, avg_delivery_time_days
FROM customer_sales_mart
