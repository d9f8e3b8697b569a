-- Days in transit and days late of each delivered order.
-- uses: typed_orders
SELECT order_id, order_status,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT
           AS delivery_days,
       floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INT
           AS days_late
FROM typed_orders
WHERE order_delivered_customer_date IS NOT NULL
