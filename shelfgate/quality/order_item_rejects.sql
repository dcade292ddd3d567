SELECT order_id, item_id, product_id, quantity, list_price, discount,
    concat_ws(',', bad_ids, bad_quantity,
        if(price >= 0, NULL, 'list_price'), if(share BETWEEN 0 AND 1, NULL, 'discount')
    ) AS validation_faults,
    concat_ws(',', bad_ids, bad_quantity, if(price <= 0, 'list_price', NULL)) AS cleaning_faults
FROM (
    SELECT *, $number(list_price) AS price, $number(discount) AS share,
        if($whole(quantity) > 0, NULL, 'quantity') AS bad_quantity,
        nullif(concat_ws(',',
            if(order_id IS NULL, 'order_id', NULL),
            if(item_id IS NULL, 'item_id', NULL),
            if(product_id IS NULL, 'product_id', NULL)
        ), '') AS bad_ids
    FROM order_items
)
WHERE validation_faults || cleaning_faults <> ''
