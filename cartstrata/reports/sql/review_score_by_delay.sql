-- Review scores by the lateness of the order.
-- uses: scored_reviews, typed_orders
SELECT CASE WHEN file_pos IS NULL THEN 'no_order'
            WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN days_late IS NULL THEN 'no_estimate'
            WHEN days_late <= 0 THEN 'on_time'
            WHEN days_late <= 7 THEN 'late_week'
            ELSE 'late_more' END AS delay_band,
       count(*) AS review_count, avg(score) AS avg_score, avg((score <= 2)::INT) AS low_share
FROM scored_reviews
LEFT JOIN (
    SELECT *, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late
    FROM typed_orders
) USING (order_id)
GROUP BY delay_band
