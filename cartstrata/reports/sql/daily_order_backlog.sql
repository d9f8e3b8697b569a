-- Every order on every day that it was open, counted per day and state.
-- uses: purchases
WITH used AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS bought,
           order_delivered_carrier_date::DATE AS handed_over,
           order_estimated_delivery_date::DATE AS due,
           least(order_delivered_customer_date::DATE - 1, max(bought) OVER ()) AS last_open
    FROM purchases
    WHERE order_status IS DISTINCT FROM 'canceled'
), open_days AS (
    SELECT *, unnest(generate_series(bought, last_open, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM used
)
SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (handed_over <= backlog_date) AS with_carrier,
       count(*) FILTER (due < backlog_date) AS overdue,
       (backlog_date - min(bought))::INT AS oldest_days
FROM open_days
GROUP BY backlog_date, customer_state
