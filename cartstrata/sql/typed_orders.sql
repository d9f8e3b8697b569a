-- Kept orders with typed times.
-- uses: order_states
SELECT * EXCLUDE (exported_at) FROM order_states
WHERE exported_at IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_pos) = 1
