-- Every payment row with its readable amounts, and whether it is the first of its key.
-- uses: patterns
SELECT raw_payments.*,
       CASE WHEN regexp_full_match(payment_value, a_number)
            THEN TRY_CAST(payment_value AS DECIMAL(28, 6)) END AS paid,
       file_pos = min(file_pos) OVER (PARTITION BY order_id, payment_sequential) AS is_kept
FROM raw_payments, patterns
