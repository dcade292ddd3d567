SELECT category_name,
    (row_number() OVER (category ORDER BY sales DESC, product_id))::INT AS sales_rank,
    product_id, product_name, units::BIGINT AS total_quantity, sales::DOUBLE AS total_sales,
    sales::DOUBLE / nullif(sum(sales) OVER category, 0) AS category_share
FROM (
    SELECT category_name, product_id, product_name, sum(quantity) AS units, sum(amount) AS sales
    FROM accepted_lines JOIN accepted_products USING (product_id)
    JOIN accepted_categories USING (category_id)
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY category_name)
QUALIFY sales_rank <= 10
