SELECT category_name, units::BIGINT AS total_quantity,
    $rounded(sales, 1) AS total_sales, $rounded(discounts, lines) AS avg_discount
FROM (
    SELECT category_name, sum(quantity) AS units, sum(amount) AS sales,
        sum(discount) AS discounts, count(*) AS lines
    FROM accepted_lines JOIN accepted_products USING (product_id)
    JOIN accepted_categories USING (category_id)
    GROUP BY ALL
)
