SELECT ['dropped', 'once', 'multiplied'][1 + least(product_rows, 2)] AS in_product_report,
    ['dropped', 'once', 'multiplied'][1 + least(category_rows, 2)] AS in_category_report,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM (
    SELECT *,
        (SELECT count(product_name) FROM products WHERE product_id = l.product_id) AS product_rows,
        (
            SELECT count(category_name) FROM products JOIN categories USING (category_id)
            WHERE product_id = l.product_id
        ) AS category_rows
    FROM typed_lines l
)
GROUP BY ALL
