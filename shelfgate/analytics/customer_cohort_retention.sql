WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_orders
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, cohort_size,
    active_customers / cohort_size AS retention
FROM dated_orders JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
