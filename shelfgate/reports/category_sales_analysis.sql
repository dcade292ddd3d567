SELECT category_name, units::BIGINT AS total_quantity,
    $rounded(sales, 1) AS total_sales, $rounded(discounts, discounted) AS avg_discount
FROM (
    SELECT category_name, coalesce(sum(quantity), 0) AS units, coalesce(sum(amount), 0) AS sales,
        sum(discount) AS discounts, count(discount) AS discounted
    FROM typed_lines JOIN products USING (product_id) JOIN categories USING (category_id)
    WHERE category_name IS NOT NULL
    GROUP BY ALL
)
