SELECT product_id, order_day, units::BIGINT AS day_quantity, sales::DOUBLE AS day_sales,
    (sum(units) OVER (in_time RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS quantity_7d,
    (sum(units) OVER (in_time RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS quantity_28d,
    (sum(sales) OVER (in_time RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS sales_28d
FROM (
    SELECT product_id, order_day, sum(quantity) AS units, sum(amount) AS sales
    FROM dated_lines GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY product_id ORDER BY order_day)
