-- Rows, nulls and repeated rows of the mart.
-- uses: exact_mart
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM exact_mart)
    ON COLUMNS(*) INTO NAME column_name VALUE rows
)
SELECT 'dm_vendas_clientes' AS table_name, column_name, ordinal, data_type,
       (SELECT count(*) FROM exact_mart) AS row_count,
       (SELECT count(*) FROM exact_mart) - rows AS null_count,
       (SELECT count(*) - count(DISTINCT exact_mart) FROM exact_mart) AS duplicate_rows
FROM filled
JOIN (VALUES
    (1, 'customer_unique_id', 'string'),
    (2, 'estado_cliente', 'string'),
    (3, 'cidade_cliente', 'string'),
    (4, 'total_pedidos', 'int'),
    (5, 'total_gasto', 'double'),
    (6, 'data_primeira_compra', 'timestamp_ntz'),
    (7, 'data_ultima_compra', 'timestamp_ntz'),
    (8, 'dias_desde_ultima_compra', 'int'),
    (9, 'avg_delivery_time_days', 'double'),
    (10, 'categoria_mais_comprada', 'string')
) AS published(ordinal, column_name, data_type) USING (column_name)
