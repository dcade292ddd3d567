WITH members AS (
    SELECT DISTINCT order_id, product_id FROM accepted_lines
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS items
    FROM members a JOIN members b USING (order_id) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 20
), threes AS (
    SELECT order_id, twos.items || [product_id] AS items
    FROM twos JOIN members USING (order_id) WHERE twos.items[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY twos.items, product_id) >= 20
), fours AS (
    SELECT order_id, threes.items || [product_id] AS items
    FROM threes JOIN members USING (order_id) WHERE threes.items[3] < product_id
    QUALIFY count(*) OVER (PARTITION BY threes.items, product_id) >= 20
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    len(items)::INT AS set_size, count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
