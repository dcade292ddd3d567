WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM accepted_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    count(*) / a.holding AS confidence_ab, count(*) / b.holding AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.holding * b.holding) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 3
