WITH monthly AS (
    SELECT category_name, order_month, sum(quantity) AS units, sum(amount) AS sales
    FROM dated_lines JOIN accepted_products USING (product_id)
    JOIN accepted_categories USING (category_id)
    GROUP BY ALL
), calendar AS (
    SELECT category_name, unnest((
        SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM monthly
    ))::DATE AS order_month
    FROM (SELECT DISTINCT category_name FROM monthly)
)
SELECT c.category_name, c.order_month,
    coalesce(m.units, 0)::BIGINT AS total_quantity,
    coalesce(m.sales, 0)::DOUBLE AS total_sales,
    coalesce(sum(m.sales) OVER (
        PARTITION BY c.category_name, year(c.order_month) ORDER BY c.order_month
    ), 0)::DOUBLE AS year_to_date_sales,
    total_sales / nullif(earlier.sales, 0) AS year_ratio
FROM calendar c
LEFT JOIN monthly m USING (category_name, order_month)
LEFT JOIN monthly earlier ON earlier.category_name = c.category_name
    AND earlier.order_month = c.order_month - INTERVAL 1 YEAR
