SELECT grouping(brand_name, category_name, model_year)::INT AS rolled_up,
    brand_name, category_name, model_year,
    sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales,
    avg(discount)::DOUBLE AS avg_discount, count(DISTINCT order_id) AS order_count
FROM accepted_lines JOIN accepted_products USING (product_id)
JOIN accepted_brands USING (brand_id) JOIN accepted_categories USING (category_id)
GROUP BY CUBE (brand_name, category_name, model_year)
HAVING count(*) > 0
