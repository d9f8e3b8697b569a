-- The wide table at item grain.
-- uses: exact_fact
SELECT * REPLACE (
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    valor_total_item::DOUBLE AS valor_total_item
)
FROM exact_fact
