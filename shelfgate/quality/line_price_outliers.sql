SELECT order_id, item_id, product_id, list_price::DOUBLE AS list_price,
    middle::DOUBLE AS median_price, if(l.list_price > middle, 'high', 'low') AS direction
FROM accepted_lines l
JOIN (
    SELECT product_id, median(list_price::DECIMAL(18, 6)) AS middle FROM accepted_lines GROUP BY ALL
) USING (product_id)
WHERE l.list_price > 5 * middle OR 5 * l.list_price < middle
