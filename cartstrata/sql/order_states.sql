-- Every exported order row and every update, with typed times. Only updates have exported_at.
-- uses: patterns
SELECT file_pos, exported_at, order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('^order_.*_(timestamp|at|date)$'), a_time)
            THEN TRY_CAST(trim(COLUMNS('^order_.*_(timestamp|at|date)$')) AS TIMESTAMP) END
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_updates), patterns
