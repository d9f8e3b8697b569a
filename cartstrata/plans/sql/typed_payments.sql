-- The first payment with a readable value per key.
-- uses: payment_rows
SELECT order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
       payment_installments, TRY_CAST(payment_value AS DOUBLE) AS payment_value
FROM payment_rows
WHERE paid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_pos) = 1
