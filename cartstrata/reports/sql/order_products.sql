-- Each product once per order that holds it.
-- uses: kept_items
SELECT DISTINCT order_id, product_id FROM kept_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
