-- How many orders each two products share, in both directions.
-- uses: order_products
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
FROM order_products AS a JOIN order_products AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
