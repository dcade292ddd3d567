SELECT store_id, product_id, quantity, update_id AS last_update_id
FROM stock_counts
QUALIFY NOT deleted AND 1 = row_number() OVER (
    PARTITION BY store_id, product_id ORDER BY changed_at DESC, update_id DESC
)
