-- The records of all loaded review files.
-- uses: landed_records
SELECT file_id, record_no, field['review_id'] AS review_id, field['order_id'] AS order_id,
       field['review_score'] AS review_score,
       field['review_comment_title'] AS review_comment_title,
       field['review_comment_message'] AS review_comment_message,
       field['review_creation_date'] AS review_creation_date,
       field['review_answer_timestamp'] AS review_answer_timestamp
FROM landed_records
WHERE table_name = 'reviews'
