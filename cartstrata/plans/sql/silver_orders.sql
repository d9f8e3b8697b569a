-- One row per order with typed times; the approval time stays text.
-- uses: typed_orders
SELECT * EXCLUDE (file_pos) REPLACE (
    replace(strftime(order_approved_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS order_approved_at
)
FROM typed_orders
