-- Each person's spend per category, ranked.
-- uses: exact_fact
SELECT customer_unique_id, product_category_name, count(*) AS units,
       sum(valor_total_item)::DOUBLE AS spend,
       row_number() OVER (
           PARTITION BY customer_unique_id
           ORDER BY sum(valor_total_item) DESC, product_category_name
       )::INT AS spend_rank
FROM exact_fact
WHERE customer_unique_id IS NOT NULL AND product_category_name IS NOT NULL
GROUP BY customer_unique_id, product_category_name
