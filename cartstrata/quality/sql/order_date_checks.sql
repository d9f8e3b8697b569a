-- Order steps that are out of sequence.
-- uses: typed_orders
SELECT order_id, rule_name, floor(epoch(gap))::BIGINT AS seconds_early
FROM (
    UNPIVOT (
        SELECT order_id,
               order_purchase_timestamp - order_approved_at AS approval_before_purchase,
               order_approved_at - order_delivered_carrier_date AS carrier_before_approval,
               order_delivered_carrier_date - order_delivered_customer_date
                   AS delivery_before_carrier,
               order_purchase_timestamp - order_delivered_customer_date AS delivery_before_purchase,
               order_purchase_timestamp - order_estimated_delivery_date AS estimate_before_purchase
        FROM typed_orders
    ) ON COLUMNS('_before_') INTO NAME rule_name VALUE gap
)
WHERE epoch(gap) > 0
