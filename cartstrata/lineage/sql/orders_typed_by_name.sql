-- Order rows with all times typed but the approval.
-- uses: order_states
SELECT order_states.* EXCLUDE (exported_at)
           REPLACE (raw_orders.order_approved_at AS order_approved_at)
FROM order_states JOIN raw_orders USING (file_pos)
WHERE exported_at IS NULL
