-- Orders with a delivery time.
-- uses: typed_orders
SELECT * EXCLUDE (file_pos) FROM typed_orders WHERE order_delivered_customer_date IS NOT NULL
