WITH live AS (
    SELECT * FROM dated_orders WHERE store_id IS NOT NULL AND $upper(order_status) <> 'CANCELLED'
), days AS (
    SELECT store_id, DATE '2022-01-01' + unnest(range(1096))::INT AS backlog_day
    FROM (SELECT DISTINCT store_id FROM live)
)
SELECT days.store_id, backlog_day, count(order_id) AS open_orders,
    count(order_id) FILTER (required_day < backlog_day) AS overdue_orders
FROM days LEFT JOIN live ON live.store_id = days.store_id
    AND order_day <= backlog_day AND coalesce(shipped_day, 'infinity') > backlog_day
GROUP BY ALL
