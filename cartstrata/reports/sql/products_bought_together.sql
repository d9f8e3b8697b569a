-- Pairs of products that share at least three orders.
-- uses: product_links
WITH own AS (SELECT product_id, count(*) AS orders FROM order_products GROUP BY product_id)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / a.orders AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM order_products) / (a.orders * b.orders)
           AS lift
FROM product_links
JOIN own AS a ON a.product_id = product_a
JOIN own AS b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 3
