-- The orders behind each version of the mart, and the persons for whom they count.
-- uses: typed_orders, kept_customers, account_owners, order_upsert
WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', order_purchase_timestamp)::DATE AS first_day,
           first_day + INTERVAL 3 MONTH AS next_start
    FROM typed_orders
), versions AS (
    SELECT 'standard' AS version, * FROM typed_orders
    UNION ALL BY NAME
    SELECT 'updated' AS version, * FROM order_upsert
    UNION ALL BY NAME
    SELECT first_day::VARCHAR AS version, typed_orders.* REPLACE (
        CASE WHEN order_delivered_customer_date < next_start THEN order_delivered_customer_date END
            AS order_delivered_customer_date
    )
    FROM typed_orders JOIN quarters ON order_purchase_timestamp < next_start
)
SELECT versions.*, customer_unique_id FROM versions LEFT JOIN kept_customers USING (customer_id)
UNION ALL BY NAME
SELECT 'all accounts' AS version, typed_orders.*, customer_unique_id
FROM typed_orders LEFT JOIN account_owners USING (customer_id)
