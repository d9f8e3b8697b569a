-- Payments per purchase month and method.
-- uses: payment_rows, purchases, patterns
WITH payments AS (
    SELECT order_id, purchase_month, lower(trim(payment_type, ' ')) AS payment_type,
           coalesce(paid, 0) AS paid,
           CASE WHEN regexp_full_match(payment_installments, a_number)
                THEN TRY_CAST(payment_installments AS DECIMAL(28, 6)) END AS installments
    FROM payment_rows LEFT JOIN purchases USING (order_id), patterns
    WHERE is_kept
), marked AS (
    SELECT *, EXISTS (
        FROM payments WHERE order_id = own.order_id AND payment_type IS DISTINCT FROM own.payment_type
    ) AS is_mixed
    FROM payments AS own
)
SELECT purchase_month, payment_type, count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (is_mixed) AS mixed_orders, sum(paid)::DOUBLE AS paid_total,
       paid_total / nullif(sum(sum(paid)) OVER (PARTITION BY purchase_month), 0)::DOUBLE
           AS month_share,
       avg(installments) AS avg_installments
FROM marked
GROUP BY purchase_month, payment_type
