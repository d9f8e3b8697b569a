-- Whole days from purchase to delivery of each order row.
-- uses: order_states
SELECT file_pos, order_purchase_timestamp, order_delivered_customer_date,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT AS days
FROM order_states
WHERE exported_at IS NULL
