-- Kept reviews whose score is exactly one of 1 to 5.
-- uses: kept_reviews
SELECT review_id, order_id, TRY_CAST(review_score AS INT) AS score
FROM kept_reviews
WHERE review_score IN ('1', '2', '3', '4', '5')
