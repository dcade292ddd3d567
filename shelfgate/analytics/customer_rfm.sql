WITH activity AS (
    SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS sales,
        count(*) OVER () AS everyone
    FROM dated_orders LEFT JOIN accepted_lines USING (order_id)
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, sales::DOUBLE AS total_sales,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // everyone)::INT AS money_score
FROM activity
