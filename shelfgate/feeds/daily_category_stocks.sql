WITH days AS (
    SELECT store_id, product_id, DATE '2025-01-01' + unnest(range(59))::INT AS stock_day
    FROM (SELECT DISTINCT store_id, product_id FROM stock_counts)
), closing AS (
    SELECT * FROM days JOIN stock_counts USING (store_id, product_id)
    WHERE changed_at::DATE <= stock_day
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY store_id, product_id, stock_day ORDER BY changed_at DESC, update_id DESC
    )
)
SELECT stock_day, category_name, sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT store_id) AS store_coverage, count(DISTINCT product_id) AS unique_products
FROM closing JOIN accepted_products USING (product_id) JOIN accepted_categories USING (category_id)
GROUP BY ALL
