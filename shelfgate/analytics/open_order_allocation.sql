WITH demand AS (
    SELECT order_id, product_id, store_id, ordered_at, sum(quantity)::BIGINT AS ordered_quantity
    FROM dated_lines
    WHERE store_id IS NOT NULL AND $upper(order_status) <> 'CANCELLED'
        AND order_day <= '2024-12-31' AND coalesce(shipped_day, 'infinity') > '2024-12-31'
    GROUP BY ALL
), on_hand AS (
    SELECT store_id, product_id, sum(quantity) AS units FROM accepted_stocks GROUP BY ALL
), served AS (
    SELECT order_id, product_id, store_id, ordered_quantity, least(ordered_quantity, greatest(
        0, coalesce(units, 0) + ordered_quantity - sum(ordered_quantity) OVER queue
    ))::BIGINT AS allocated_quantity
    FROM demand LEFT JOIN on_hand USING (store_id, product_id)
    WINDOW queue AS (PARTITION BY store_id, product_id ORDER BY ordered_at, order_id)
)
SELECT *, ordered_quantity - allocated_quantity AS short_quantity,
    bool_and(ordered_quantity = allocated_quantity) OVER (PARTITION BY order_id) AS order_ready
FROM served
