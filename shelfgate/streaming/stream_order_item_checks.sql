SELECT CASE WHEN order_id || item_id || product_id IS NULL THEN 'null_id'
        WHEN amount IS NULL THEN 'null_number'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN list_price < 0 THEN 'bad_price'
        WHEN discount NOT BETWEEN 0 AND 1 THEN 'bad_discount'
        ELSE 'accepted' END AS outcome,
    count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM typed_lines
GROUP BY ALL
