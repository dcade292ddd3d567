SELECT store_id, order_month, count(*) AS order_count, count(took) AS shipped_count,
    count(took) FILTER (required_day < shipped_day) AS late_count, avg(took) AS avg_days,
    list(took ORDER BY took NULLS LAST)[(50 * count(took) + 99) // 100] AS median_days,
    list(took ORDER BY took NULLS LAST)[(90 * count(took) + 99) // 100] AS p90_days
FROM (
    SELECT *, if(shipped_day >= order_day, shipped_day - order_day, NULL)::INT AS took
    FROM dated_orders
)
GROUP BY store_id, order_month
