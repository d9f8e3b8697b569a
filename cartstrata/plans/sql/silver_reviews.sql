-- One row per review.
-- uses: kept_reviews
SELECT * EXCLUDE (file_pos) FROM kept_reviews
