-- Orders with a readable purchase time, and the owner of their account.
-- uses: typed_orders, account_owners
SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM typed_orders LEFT JOIN account_owners USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
