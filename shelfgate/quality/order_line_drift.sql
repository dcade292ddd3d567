WITH cells AS (
    SELECT order_month, unnest(['quantity', 'list_price', 'discount']) AS column_name,
        unnest([quantity::DECIMAL(12, 4), list_price, discount]) AS value
    FROM dated_lines
), sides AS (
    SELECT m.order_month, column_name, value,
        count(*) FILTER (c.order_month = m.order_month) AS own,
        count(*) FILTER (c.order_month < m.order_month) AS base
    FROM (SELECT DISTINCT order_month FROM cells) m
    JOIN cells c ON c.order_month BETWEEN m.order_month - INTERVAL 12 MONTH AND m.order_month
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(
        sum(own) OVER so_far * sum(base) OVER whole - sum(base) OVER so_far * sum(own) OVER whole
    ) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY order_month, column_name),
        so_far AS (PARTITION BY order_month, column_name ORDER BY value)
)
SELECT order_month, column_name,
    sum(own)::BIGINT AS line_count, sum(base)::BIGINT AS baseline_count,
    max(gap)::DOUBLE / nullif(sum(own) * sum(base), 0) AS distance,
    if(sum(base) > 0, first(value ORDER BY gap DESC, value)::DOUBLE, NULL) AS at_value
FROM gaps
GROUP BY order_month, column_name
