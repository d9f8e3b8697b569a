-- Missing, unreadable, negative, zero and positive amounts of kept rows.
-- uses: bronze_cells, patterns
WITH amounts AS (
    SELECT *, CASE WHEN regexp_full_match(cell_value, a_number)
                   THEN TRY_CAST(cell_value AS DECIMAL(28, 6)) END AS amount
    FROM bronze_cells, patterns
    WHERE table_name IN ('raw_order_items', 'raw_payments')
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name, key ORDER BY file_pos) = 1
)
SELECT table_name, column_name, count(file_pos) - count(cell_value) AS null_count,
       count(cell_value) - count(amount) AS unreadable_count,
       count(*) FILTER (amount < 0) AS negative_count, count(*) FILTER (amount = 0) AS zero_count,
       count(*) FILTER (amount > 0) AS positive_count, min(amount)::DOUBLE AS min_value,
       max(amount)::DOUBLE AS max_value, sum(amount)::DOUBLE AS total
FROM bronze_columns LEFT JOIN amounts USING (table_name, column_name)
WHERE column_name IN ('price', 'freight_value', 'payment_installments', 'payment_value')
GROUP BY table_name, column_name
