-- Orders with the persons who hold their account.
-- uses: typed_orders, kept_customers
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       customer_unique_id, customer_city, customer_state
FROM typed_orders LEFT JOIN kept_customers USING (customer_id)
