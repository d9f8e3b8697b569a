-- Delivery times per customer state and purchase month.
-- uses: purchases
SELECT * EXCLUDE (sorted), sorted[(delivered + 1) // 2] AS median_days,
       sorted[(9 * delivered + 9) // 10] AS p90_days
FROM (
    SELECT customer_state, purchase_month, count(*) AS order_count, count(days) AS delivered,
           count(*) FILTER (
               order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
           ) AS late,
           avg(days) AS mean_days, list(days ORDER BY days NULLS LAST) AS sorted
    FROM (
        SELECT *,
               floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT
                   AS days
        FROM purchases
    )
    GROUP BY ALL
)
