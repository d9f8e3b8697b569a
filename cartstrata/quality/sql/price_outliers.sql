-- Prices at least ten times above or below their product's median.
-- uses: typed_items
WITH priced AS (
    SELECT * FROM typed_items WHERE product_id IS NOT NULL AND price > 0
), usual AS (
    SELECT product_id, len(prices) AS priced_items,
           prices[(priced_items + 1) // 2] + prices[priced_items // 2 + 1] AS twice_median
    FROM (SELECT product_id, list(price ORDER BY price) AS prices FROM priced GROUP BY product_id)
)
SELECT order_id, order_item_id, product_id, price::DOUBLE AS price,
       twice_median::DOUBLE / 2 AS median_price, priced_items
FROM priced JOIN usual USING (product_id)
WHERE priced_items >= 5 AND (priced.price >= 5 * twice_median OR 20 * priced.price <= twice_median)
