-- Each product's daily sales with trailing and running totals.
-- uses: purchases, typed_items
SELECT product_id, sales_date, units, amount::DOUBLE AS revenue,
       (sum(units) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING))::BIGINT AS units_28d,
       (sum(amount) OVER by_day)::DOUBLE AS running_revenue
FROM (
    SELECT product_id, order_purchase_timestamp::DATE AS sales_date, count(*) AS units,
           sum(item_total) AS amount
    FROM typed_items JOIN purchases USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY product_id ORDER BY sales_date)
