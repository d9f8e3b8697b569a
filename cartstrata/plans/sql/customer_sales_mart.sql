-- The customer mart as it is published.
-- uses: exact_mart
SELECT * REPLACE (total_gasto::DOUBLE AS total_gasto) FROM exact_mart
