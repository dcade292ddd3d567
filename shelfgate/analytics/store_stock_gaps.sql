WITH held AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS units
    FROM accepted_stocks JOIN accepted_stores USING (store_id)
    GROUP BY ALL
), sold AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS sold_quantity
    FROM dated_lines JOIN accepted_stores USING (store_id)
    WHERE DATE '2024-12-31' - order_day BETWEEN 0 AND 89
    GROUP BY ALL
), fullest AS (
    SELECT product_id, store_id AS source_store_id, units AS source_quantity
    FROM held WHERE units > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY units DESC, store_id) = 1
)
SELECT sold.*, if(units = 0, 'sold_out', 'not_carried') AS gap, source_store_id, source_quantity
FROM sold LEFT JOIN held USING (store_id, product_id) LEFT JOIN fullest USING (product_id)
WHERE coalesce(units, 0) = 0
