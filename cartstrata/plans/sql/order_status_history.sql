-- The periods of equal status of each order.
WITH states AS (
    SELECT order_id, order_status, exported_at FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY file_pos DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY order_id ORDER BY exported_at)
    QUALIFY row_number() OVER in_time = 1
         OR lag(order_status) OVER in_time IS DISTINCT FROM order_status
)
SELECT order_id, (row_number() OVER periods)::INT AS period_no, order_status,
       exported_at AS valid_from, lead(exported_at) OVER periods AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW periods AS (PARTITION BY order_id ORDER BY exported_at)
