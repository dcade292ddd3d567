SELECT upload_id, record_no, $id(o) AS order_id, $id(i) AS item_id, $id(p) AS product_id,
    $whole(q) AS quantity, $number(l)::DOUBLE AS list_price, $number(d)::DOUBLE AS discount,
    CASE WHEN malformed THEN 'malformed'
        WHEN order_id || item_id || product_id IS NOT NULL
            AND quantity > 0 AND list_price >= 0 AND discount BETWEEN 0 AND 1 THEN 'loaded'
        ELSE 'rejected' END AS outcome
FROM (
    SELECT *, $field(order_id) AS o, $field(item_id) AS i, $field(product_id) AS p,
        $field(quantity) AS q, $field(list_price) AS l, $field(discount) AS d
    FROM upload_records
    WHERE file_name = 'order_items.csv' AND missing = []
)
