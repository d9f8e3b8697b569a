-- Each person's earliest and latest purchase.
-- uses: customer_sales_mart
SELECT customer_unique_id, data_primeira_compra, data_ultima_compra
FROM customer_sales_mart
