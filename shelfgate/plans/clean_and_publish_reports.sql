WITH good_categories AS (
    SELECT * FROM (SELECT DISTINCT * FROM cleaned_categories WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY category_id) = 1
), good_products AS (
    SELECT * FROM (SELECT DISTINCT * FROM cleaned_products WHERE COLUMNS('_id|_name') IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), good_lines AS (
    SELECT * FROM cleaned_lines WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND list_price >= 0
), headings AS (
    SELECT product_id, 'product' AS kind, product_id AS id, product_name AS name FROM good_products
    UNION ALL
    SELECT product_id, 'category', NULL, category_name
    FROM good_products JOIN good_categories USING (category_id)
)
SELECT kind || '_sales_analysis' AS report, id AS product_id, name, units::BIGINT AS total_quantity,
    $rounded(sales, 1) AS total_sales, $rounded(discounts, lines) AS avg_discount
FROM (
    SELECT kind, id, name, sum(quantity) AS units, sum(discount) AS discounts, count(*) AS lines,
        sum(quantity::DECIMAL(20, 0) * list_price * (1 - discount)) AS sales
    FROM good_lines JOIN headings USING (product_id)
    GROUP BY ALL
)
UNION ALL BY NAME
SELECT kind || '_stocks_analysis' AS report, id AS product_id, name,
    units::BIGINT AS total_quantity, store_coverage,
    if(kind = 'category', product_count, NULL) AS unique_products,
    if(kind = 'product', $rounded(units, store_coverage), NULL) AS avg_stock_per_store
FROM (
    SELECT kind, id, name, sum(quantity) AS units,
        count(DISTINCT store_id) AS store_coverage, count(DISTINCT product_id) AS product_count
    FROM accepted_stocks JOIN headings USING (product_id)
    GROUP BY ALL
)
