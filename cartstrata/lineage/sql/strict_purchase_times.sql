-- Each purchase time as text and typed.
SELECT file_pos, order_purchase_timestamp AS delivered,
       nullif(trim(delivered), '')::TIMESTAMP AS cleaned
FROM raw_orders
