WITH versions AS (
    SELECT * FROM accepted_products UNION ALL BY NAME SELECT * FROM usable_product_updates
)
SELECT product_id, $title(product_name) AS product_name, brand_id, category_id, model_year,
    list_price::DOUBLE AS list_price,
    CASE WHEN update_id IS NULL THEN 'untouched'
        WHEN product_id IN (SELECT product_id FROM accepted_products) THEN 'updated'
        ELSE 'inserted' END AS outcome,
    update_id AS last_update_id
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
