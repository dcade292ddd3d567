SELECT category_name, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(DISTINCT store_id) AS store_coverage, count(DISTINCT product_id) AS unique_products
FROM typed_stocks JOIN products USING (product_id) JOIN categories USING (category_id)
WHERE category_name IS NOT NULL
GROUP BY category_name
