SELECT order_id, customer_id, order_day, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales
FROM (
    SELECT DISTINCT order_id, customer_id, $time(order_date)::DATE AS order_day FROM customer_orders
)
JOIN accepted_lines USING (order_id)
WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
GROUP BY ALL
