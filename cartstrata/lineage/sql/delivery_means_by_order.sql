-- Each person's mean delivery days, each order counted once.
-- uses: order_customers
SELECT customer_unique_id,
       avg(floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400))
           AS avg_delivery_time_days
FROM order_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
