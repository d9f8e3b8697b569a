-- PageRank of the linked products after ten passes.
-- uses: product_links
WITH RECURSIVE nodes AS (
    SELECT product_a AS product_id, count(*) AS neighbours, sum(pair_orders) AS weight,
           count(*) OVER () AS n
    FROM product_links
    GROUP BY product_a
), scores(pass, product_id, centrality) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT pass + 1, product_b, 0.15 / n + 0.85 * sum(centrality * pair_orders / weight)
    FROM scores JOIN nodes USING (product_id) JOIN product_links ON product_a = product_id
    WHERE pass < 10
    GROUP BY pass, product_b, n
)
SELECT product_id, neighbours, centrality FROM nodes JOIN scores USING (product_id) WHERE pass = 10
