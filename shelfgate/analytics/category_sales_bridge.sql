WITH yearly AS (
    SELECT category_name, product_id, year(order_day)::INT AS sales_year, sum(quantity) AS units,
        sum(quantity::DECIMAL(20, 0) * l.list_price) AS gross, sum(amount) AS sales
    FROM dated_lines l JOIN accepted_products USING (product_id)
    JOIN accepted_categories USING (category_id)
    GROUP BY ALL
), earlier AS (
    SELECT category_name, product_id, sales_year + 1 AS sales_year,
        units AS old_units, gross AS old_gross, sales AS old_sales
    FROM yearly
), compared AS (
    SELECT *, (units - old_units)::DECIMAL(20, 0) * old_gross AS moved,
        (abs(moved) * 10000)::HUGEINT AS scaled,
        (scaled + old_units * 50) // (old_units * 100)
            - (scaled % (old_units * 200) = old_units * 50)::INT AS cents,
        (sign(moved) * cents)::DECIMAL(30, 0) * 0.01 AS volume
    FROM yearly FULL JOIN earlier USING (category_name, product_id, sales_year)
)
SELECT category_name, sales_year,
    coalesce(sum(old_sales), 0)::DOUBLE AS previous_sales,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales,
    coalesce(sum(sales) FILTER (old_sales IS NULL), 0)::DOUBLE AS new_sales,
    coalesce(sum(old_sales) FILTER (sales IS NULL), 0)::DOUBLE AS lost_sales,
    coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
    coalesce(sum(gross - old_gross - volume), 0)::DOUBLE AS price_effect,
    coalesce(sum(sales - gross - old_sales + old_gross), 0)::DOUBLE AS discount_effect
FROM compared
WHERE sales_year > (SELECT min(sales_year) FROM yearly)
    AND sales_year <= (SELECT max(sales_year) FROM yearly)
GROUP BY ALL
