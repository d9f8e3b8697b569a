-- The orders after their latest updates.
-- uses: order_states, typed_orders
WITH latest AS (
    SELECT * EXCLUDE (file_pos, exported_at) FROM order_states
    WHERE exported_at IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, file_pos DESC) = 1
), stored AS (
    SELECT * EXCLUDE (file_pos) FROM typed_orders
)
SELECT latest.*,
       CASE WHEN stored.order_id IS NULL THEN 'inserted'
            WHEN latest IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM latest LEFT JOIN stored ON latest.order_id = stored.order_id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN latest USING (order_id)
