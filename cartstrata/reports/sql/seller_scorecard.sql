-- Each seller's sales, late hand-overs and reviews.
-- uses: typed_items, typed_orders, scored_reviews, kept_sellers
WITH sold AS (
    SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS order_count,
           sum(item_total)::DOUBLE AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units
    FROM typed_items LEFT JOIN typed_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
), reviewed AS (
    SELECT seller_id, count(*) AS reviews, avg(score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM typed_items) JOIN scored_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, seller_state, units, order_count, revenue, late_units,
       coalesce(reviews, 0) AS review_count, avg_review_score
FROM sold LEFT JOIN reviewed USING (seller_id) LEFT JOIN kept_sellers USING (seller_id)
