-- How many of each month's new customers buy in each later month.
-- uses: purchases
WITH members AS (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM purchases
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM purchases JOIN members USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
