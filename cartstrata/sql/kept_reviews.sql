-- The first row of each natural key.
SELECT * FROM raw_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_pos) = 1
