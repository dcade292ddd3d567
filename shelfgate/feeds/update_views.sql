-- view: usable_stock_updates
SELECT * FROM (
    SELECT DISTINCT * REPLACE ($whole(quantity) AS quantity, coalesce(deleted, false) AS deleted)
    FROM stock_updates
)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND (deleted OR quantity >= 0)

-- view: usable_product_updates
SELECT * FROM (
    SELECT DISTINCT *
        REPLACE ($whole(model_year)::INT AS model_year, $number(list_price) AS list_price)
    FROM product_updates
)
WHERE COLUMNS('_id|_name') IS NOT NULL AND list_price > 0

-- view: stock_counts
SELECT store_id, product_id, quantity, deleted, changed_at, update_id FROM usable_stock_updates
UNION ALL
SELECT store_id, product_id, sum(quantity)::BIGINT, false, '-infinity'::TIMESTAMP, NULL
FROM accepted_stocks
GROUP BY store_id, product_id

-- view: catalogue_prices
SELECT product_id, changed_at, arg_max(list_price, update_id) AS price
FROM usable_product_updates
GROUP BY ALL
