WITH sold AS (
    SELECT store_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
        sum(quantity) AS units, sum(amount) AS sales, avg(discount)::DOUBLE AS avg_discount
    FROM accepted_orders LEFT JOIN accepted_lines USING (order_id)
    GROUP BY ALL
), held AS (
    SELECT store_id, sum(quantity) AS units, count(DISTINCT product_id) AS kinds
    FROM accepted_stocks
    GROUP BY ALL
)
SELECT store_id, store_name, coalesce(orders, 0) AS order_count,
    coalesce(buyers, 0) AS customer_count, coalesce(sold.units, 0)::BIGINT AS total_quantity,
    coalesce(sales, 0)::DOUBLE AS total_sales, avg_discount,
    coalesce(held.units, 0)::BIGINT AS stock_quantity, coalesce(kinds, 0) AS stocked_products
FROM accepted_stores LEFT JOIN sold USING (store_id) LEFT JOIN held USING (store_id)
