-- One row per payment.
-- uses: kept_payments
SELECT * EXCLUDE (file_pos) FROM kept_payments
