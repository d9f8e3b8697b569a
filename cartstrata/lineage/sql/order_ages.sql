-- Whole days from each purchase to the latest of all.
-- uses: recency_anchor
SELECT order_id, order_purchase_timestamp, latest_purchase,
       floor(epoch(latest_purchase - order_purchase_timestamp) / 86400)::INT AS age_days
FROM typed_orders, recency_anchor
