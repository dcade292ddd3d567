SELECT task, status,
    CASE WHEN status <> 'success' THEN NULL
        WHEN task = 'category_sales_analysis' THEN (SELECT count(*) FROM category_sales_analysis)
        WHEN task = 'category_stocks_analysis' THEN (SELECT count(*) FROM category_stocks_analysis)
        WHEN task = 'product_sales_analysis' THEN (SELECT count(*) FROM product_sales_analysis)
        WHEN task = 'product_stocks_analysis' THEN (SELECT count(*) FROM product_stocks_analysis)
        ELSE row_count END AS row_count
FROM (
    SELECT task, own.row_count,
        CASE WHEN EXISTS (FROM table_verdicts v WHERE NOT v.passed AND v.table_name IN ancestors)
            THEN 'upstream_failed' WHEN NOT own.passed THEN 'failed' ELSE 'success' END AS status
    FROM task_ancestors LEFT JOIN table_verdicts own ON own.table_name = task
)
