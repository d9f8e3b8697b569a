-- Each day's orders against the last four days of its weekday that had any.
-- uses: purchases
WITH daily AS (
    SELECT order_purchase_timestamp::DATE AS day, count(*) AS orders FROM purchases GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily AS own
    WHERE (SELECT count(*) FROM daily WHERE abs(day - own.day) BETWEEN 1 AND 14) >= 3
), compared AS (
    SELECT own.day AS purchase_date, coalesce(orders, 0) AS order_count, (
        SELECT avg(orders) FROM (
            SELECT orders FROM daily SEMI JOIN calendar USING (day)
            WHERE day < own.day AND (own.day - day) % 7 = 0
            ORDER BY day DESC LIMIT 4
        )
    ) AS expected_orders
    FROM calendar AS own LEFT JOIN daily USING (day)
)
SELECT *,
       CASE WHEN expected_orders IS NULL THEN 'no_history'
            WHEN abs(order_count - expected_orders) <= 4 * sqrt(expected_orders) THEN 'usual'
            WHEN order_count < expected_orders THEN 'low'
            ELSE 'high' END AS verdict
FROM compared
UNION ALL
SELECT day, orders, NULL, 'stray' FROM daily ANTI JOIN calendar USING (day)
