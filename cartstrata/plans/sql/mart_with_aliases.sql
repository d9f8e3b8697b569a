-- The mart over all accounts of each person, each delivery counted once.
-- uses: marts
SELECT marts.* EXCLUDE (version)
           REPLACE (total_gasto::DOUBLE AS total_gasto, mean_days AS avg_delivery_time_days),
       accounts
FROM marts
JOIN (
    SELECT version, customer_unique_id, count(DISTINCT customer_id)::INT AS accounts,
           avg(floor(
               epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400
           )) AS mean_days
    FROM owned_orders
    GROUP BY ALL
) USING (version, customer_unique_id)
WHERE version = 'all accounts'
