WITH sold AS (
    SELECT staff_id, count(DISTINCT order_id) AS orders, sum(amount) AS sales
    FROM accepted_orders LEFT JOIN accepted_lines USING (order_id)
    GROUP BY ALL
)
SELECT superior AS staff_id, count(*) AS team_size,
    coalesce(sum(sales) FILTER (superior = s.staff_id), 0)::DOUBLE AS own_sales,
    coalesce(sum(orders), 0)::BIGINT AS team_orders, coalesce(sum(sales), 0)::DOUBLE AS team_sales
FROM superiors s LEFT JOIN sold USING (staff_id)
GROUP BY superior
