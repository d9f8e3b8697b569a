-- What each order's items cost, against what was paid.
-- uses: typed_items, payment_rows
WITH totals AS (
    SELECT order_id, coalesce(items, 0) AS item_count, coalesce(cost, 0) AS cost,
           coalesce(payments, 0) AS payment_count, coalesce(paid, 0) AS paid
    FROM (SELECT order_id, count(*) AS items, sum(item_total) AS cost FROM typed_items GROUP BY ALL)
    FULL JOIN (
        SELECT order_id, count(*) AS payments, sum(paid) AS paid
        FROM payment_rows WHERE is_kept GROUP BY order_id
    ) USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT order_id, item_count, cost::DOUBLE AS items_total, payment_count, paid::DOUBLE AS paid_total,
       (paid - cost)::DOUBLE AS difference,
       CASE WHEN item_count = 0 THEN 'no_items'
            WHEN payment_count = 0 THEN 'no_payment'
            WHEN abs(paid - cost) <= 0.01 THEN 'matched'
            WHEN paid > cost THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM totals
