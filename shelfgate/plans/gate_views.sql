-- view: table_verdicts
SELECT table_name, coalesce(bool_and(outcome = 'accepted'), false) AS passed,
    sum(row_count)::BIGINT AS row_count
FROM (
    SELECT unnest([
        'brands', 'categories', 'products', 'stores', 'staffs', 'stocks',
        'customers', 'customer_orders', 'order_items'
    ]) AS table_name
)
LEFT JOIN quarantine_bad_rows USING (table_name)
GROUP BY ALL

-- view: task_ancestors
SELECT unnest(tasks) AS task, ancestors
FROM (VALUES
    (['brands', 'categories', 'stores', 'customers'], []),
    (['products'], ['brands', 'categories']),
    (['staffs'], ['stores']),
    (['customer_orders'], ['customers']),
    (['stocks'], ['brands', 'categories', 'products', 'stores']),
    (['order_items'], ['brands', 'categories', 'products', 'customers', 'customer_orders']),
    (
        ['category_stocks_analysis', 'product_stocks_analysis'],
        ['brands', 'categories', 'products', 'stores', 'stocks']
    ),
    (
        ['category_sales_analysis', 'product_sales_analysis'],
        ['brands', 'categories', 'products', 'customers', 'customer_orders', 'order_items']
    )
) AS graph (tasks, ancestors)
