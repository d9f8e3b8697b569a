-- The latest purchase of all.
-- uses: typed_orders
SELECT max(order_purchase_timestamp) AS latest_purchase FROM typed_orders
