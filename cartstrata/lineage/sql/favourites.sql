-- Each person's favourite category.
-- uses: customer_sales_mart
SELECT customer_unique_id, categoria_mais_comprada
FROM customer_sales_mart
