SELECT upload_id, record_no, $id(p) AS product_id, $field(product_name) AS product_name,
    $id(b) AS brand_id, $id(c) AS category_id,
    $whole(y)::INT AS model_year, $number(l)::DOUBLE AS list_price
FROM (
    SELECT *, $field(product_id) AS p, $field(brand_id) AS b, $field(category_id) AS c,
        $field(model_year) AS y, $field(list_price) AS l
    FROM upload_records
    WHERE file_name = 'products.csv' AND NOT malformed
)
