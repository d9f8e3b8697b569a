-- The gate's findings on the mart.
-- uses: exact_mart
SELECT check_name, violations, violations = 0 AS passed,
       check_name <> 'recency_not_negative' AS blocking
FROM (
    UNPIVOT (
        SELECT 0::BIGINT AS required_columns,
               count(*) - count(customer_unique_id) AS key_not_null,
               count(*) - count(DISTINCT [customer_unique_id]) AS key_unique,
               count(*) FILTER (data_primeira_compra > data_ultima_compra) AS date_order,
               count(*) FILTER (dias_desde_ultima_compra < 0) AS recency_not_negative
        FROM exact_mart
    ) ON COLUMNS(*) INTO NAME check_name VALUE violations
)
