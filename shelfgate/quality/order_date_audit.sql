SELECT store_id, count(*) AS order_rows, count(*) - count(ordered) AS undated,
    count(*) FILTER (required < ordered) AS required_before_ordered,
    count(*) FILTER (shipped < ordered) AS shipped_before_ordered,
    count(*) FILTER (status = 'SHIPPED' AND shipped IS NULL) AS shipped_without_date,
    count(shipped) FILTER (status IS DISTINCT FROM 'SHIPPED') AS dated_but_not_shipped
FROM (
    SELECT store_id, order_status AS status, order_date::DATE AS ordered,
        required_date::DATE AS required, shipped_date::DATE AS shipped
    FROM cleaned_orders
)
GROUP BY store_id
