-- Every exported order row with all five times typed.
-- uses: order_states
SELECT * EXCLUDE (file_pos, exported_at) FROM order_states WHERE exported_at IS NULL
