SELECT *, count(*) OVER () = (
    SELECT count(DISTINCT order_id) FROM cleaned_orders
    WHERE customer_id IS NOT NULL AND order_status IS NOT NULL
) AS published
FROM cleaned_orders
