-- Where the money of every delivered item row goes.
-- uses: item_rows, kept_orders, kept_customers
WITH judged AS (
    SELECT order_id, item_total,
           CASE WHEN NOT is_kept THEN 'duplicate'
                WHEN kept_orders.file_pos IS NULL THEN 'no_order'
                WHEN customer_id IN (
                    SELECT customer_id FROM kept_customers WHERE customer_unique_id IS NOT NULL
                ) THEN 'in_mart'
                WHEN customer_id IN (
                    SELECT customer_id FROM raw_customers WHERE customer_unique_id IS NOT NULL
                ) THEN 'dropped_account'
                ELSE 'no_customer' END AS outcome
    FROM item_rows LEFT JOIN kept_orders USING (order_id)
)
SELECT outcome, count(item_total) AS item_rows, count(DISTINCT order_id) AS order_count,
       coalesce(sum(item_total), 0)::DOUBLE AS amount
FROM unnest(['duplicate', 'no_order', 'in_mart', 'dropped_account', 'no_customer']) AS o(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
