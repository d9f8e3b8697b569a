-- Each person's spend and favourite category.
-- uses: customer_sales_mart
SELECT customer_unique_id, total_gasto, categoria_mais_comprada
FROM customer_sales_mart
