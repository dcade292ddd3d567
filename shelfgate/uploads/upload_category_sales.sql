WITH names AS (
    SELECT upload_id, $field(category_id) AS id_text, $id(id_text) AS category_id,
        $field(category_name) AS category_name
    FROM upload_records
    WHERE file_name = 'categories.csv'
), passed AS (
    SELECT * FROM upload_gate_status WHERE task = 'category_sales_analysis' AND status = 'success'
), sold AS (
    SELECT upload_id, product_id, quantity::DECIMAL(20, 0) AS quantity,
        list_price::DECIMAL(12, 4) AS price, discount::DECIMAL(12, 4) AS discount
    FROM ingest_order_item_files SEMI JOIN passed USING (upload_id)
)
SELECT upload_id, category_name, units::BIGINT AS total_quantity,
    $rounded(sales, 1) AS total_sales, $rounded(discounts, lines) AS avg_discount
FROM (
    SELECT upload_id, category_name, sum(quantity) AS units, sum(discount) AS discounts,
        sum(quantity * price * (1 - discount)) AS sales, count(*) AS lines
    FROM sold
    JOIN ingest_product_files USING (upload_id, product_id)
    JOIN names USING (upload_id, category_id)
    GROUP BY ALL
)
