-- Each person's units and spend per category.
-- uses: customer_category_spend
SELECT * EXCLUDE (spend_rank) FROM customer_category_spend
