-- The mart's rows of the state SP.
-- uses: customer_sales_mart
SELECT * FROM customer_sales_mart WHERE estado_cliente = 'SP'
