-- The mart rebuilt on the updated orders, and what an incremental refresh does to each person.
-- uses: marts, exact_mart, order_upsert
SELECT * EXCLUDE (version) REPLACE (total_gasto::DOUBLE AS total_gasto),
       CASE WHEN customer_unique_id NOT IN (
                SELECT customer_unique_id FROM exact_mart
            ) THEN 'inserted'
            WHEN customer_unique_id IN (
                SELECT customer_unique_id FROM owned_orders JOIN order_upsert USING (order_id)
                WHERE version IN ('standard', 'updated')
                  AND order_upsert.merge_action <> 'unchanged'
            ) THEN 'refreshed'
            ELSE 'carried' END AS merge_action
FROM marts
WHERE version = 'updated'
