-- Which order files hold only readable times.
-- uses: landed_records, patterns
WITH times AS (
    SELECT file_id, record_no, unnest([
        field['order_purchase_timestamp'], field['order_approved_at'],
        field['order_delivered_carrier_date'], field['order_delivered_customer_date'],
        field['order_estimated_delivery_date']
    ]) AS value
    FROM landed_records
    WHERE table_name = 'orders'
), judged AS (
    SELECT *, value IS NOT NULL AND (
        NOT regexp_full_match(value, a_time) OR TRY_CAST(trim(value) AS TIMESTAMP) IS NULL
    ) AS is_bad
    FROM times, patterns
)
SELECT file_id, count(DISTINCT record_no) AS record_count, count(*) FILTER (is_bad) AS bad_values,
       min(record_no) FILTER (is_bad) AS first_bad_record, bad_values = 0 AS accepted,
       CASE WHEN accepted THEN record_count ELSE 0 END AS rows_stored
FROM judged
GROUP BY file_id
