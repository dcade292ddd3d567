SELECT product_id, sales::DOUBLE AS total_sales, sales_rank,
    so_far::DOUBLE / nullif(everything, 0) AS cumulative_share,
    CASE WHEN 100 * (so_far - sales) < 80 * everything THEN 'A'
        WHEN 100 * (so_far - sales) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS sales_rank,
        sum(sales) OVER best_first AS so_far, sum(sales) OVER () AS everything
    FROM (
        SELECT product_id, coalesce(sum(amount), 0) AS sales
        FROM accepted_products LEFT JOIN accepted_lines USING (product_id)
        GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY sales DESC, product_id)
)
