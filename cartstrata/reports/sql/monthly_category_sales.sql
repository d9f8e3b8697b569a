-- Sales per month and category.
-- uses: purchases, typed_items, silver_products, kept_translation
WITH monthly AS (
    SELECT purchase_month AS sales_month, product_category_name AS category,
           count(DISTINCT order_id) AS order_count, count(*) AS units, sum(item_total) AS revenue
    FROM typed_items JOIN purchases USING (order_id) LEFT JOIN silver_products USING (product_id)
    GROUP BY ALL
)
SELECT m.sales_month, m.category AS product_category_name,
       product_category_name_english AS category_english, m.order_count, m.units,
       m.revenue::DOUBLE AS revenue,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.sales_month), 0)::DOUBLE
           AS month_share,
       earlier.revenue::DOUBLE AS previous_revenue
FROM monthly AS m
LEFT JOIN kept_translation ON kept_translation.product_category_name = m.category
LEFT JOIN monthly AS earlier
       ON earlier.category IS NOT DISTINCT FROM m.category
      AND earlier.sales_month + INTERVAL 1 MONTH = m.sales_month
