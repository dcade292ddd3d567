SELECT category_id, count(*) AS line_count,
    if(min(discount) < max(discount), regr_slope(quantity, discount), NULL) AS slope,
    avg(quantity) - slope * avg(discount) AS intercept,
    CASE WHEN slope IS NOT NULL AND min(quantity) < max(quantity)
        THEN regr_r2(quantity, discount) END AS r_squared
FROM accepted_lines JOIN accepted_products USING (product_id)
GROUP BY category_id
