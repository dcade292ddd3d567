SELECT store_id, category_id, sum(quantity)::BIGINT AS total_quantity,
    sum(worth)::DOUBLE AS stock_value,
    sum(if(list_price > 0, 0, quantity))::BIGINT AS unpriced_quantity,
    sum(if(product_id IN (SELECT product_id FROM accepted_lines), 0, worth))::DOUBLE AS unsold_value
FROM (
    SELECT *, if(list_price > 0, quantity::DECIMAL(20, 0) * list_price, 0) AS worth
    FROM accepted_stocks JOIN accepted_products USING (product_id)
)
GROUP BY store_id, category_id
