-- The update feed with its data columns as text.
SELECT * REPLACE (exported_at::VARCHAR AS exported_at) FROM order_updates
