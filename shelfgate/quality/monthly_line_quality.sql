SELECT store_id, order_month, count(*) AS line_count,
    count(*) FILTER (has_null) AS null_lines,
    count(*) FILTER (out_of_range) AS range_lines,
    count(*) FILTER (has_null OR out_of_range) / count(*) AS bad_share
FROM (
    SELECT order_id, order_id || item_id || product_id || amount IS NULL AS has_null,
        quantity <= 0 OR list_price < 0 OR discount NOT BETWEEN 0 AND 1 AS out_of_range
    FROM typed_lines
)
LEFT JOIN accepted_orders USING (order_id)
GROUP BY ALL
