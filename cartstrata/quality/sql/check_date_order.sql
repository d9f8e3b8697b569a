-- The orders that break each sequence rule.
-- uses: order_date_checks
SELECT rule_name, count(seconds_early) AS violations, violations = 0 AS passed
FROM unnest([
    'approval_before_purchase', 'carrier_before_approval', 'delivery_before_carrier',
    'delivery_before_purchase', 'estimate_before_purchase'
]) AS rules(rule_name)
LEFT JOIN order_date_checks USING (rule_name)
GROUP BY rule_name
