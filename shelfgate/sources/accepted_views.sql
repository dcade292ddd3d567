-- view: accepted_brands
SELECT * FROM (SELECT DISTINCT * FROM brands WHERE COLUMNS(*) IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY brand_id) = 1

-- view: accepted_categories
SELECT * FROM (SELECT DISTINCT * FROM categories WHERE COLUMNS(*) IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY category_id) = 1

-- view: accepted_products
SELECT * REPLACE ($whole(model_year)::INT AS model_year, $number(list_price) AS list_price)
FROM (
    SELECT DISTINCT * FROM products
    WHERE COLUMNS(['product_id', 'product_name', 'brand_id', 'category_id']) IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1

-- view: accepted_stores
SELECT * FROM (SELECT DISTINCT * FROM stores WHERE store_id IS NOT NULL AND store_name IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY store_id) = 1

-- view: accepted_orders
SELECT order_id, customer_id, order_status, store_id, staff_id,
    $time(order_date) AS ordered_at,
    ordered_at::DATE AS order_day,
    date_trunc('month', ordered_at)::DATE AS order_month,
    $time(required_date)::DATE AS required_day,
    $time(shipped_date)::DATE AS shipped_day
FROM (
    SELECT DISTINCT * FROM customer_orders
    WHERE COLUMNS(['order_id', 'customer_id', 'order_status', 'order_date']) IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1

-- view: dated_orders
SELECT * FROM accepted_orders WHERE order_day IS NOT NULL

-- view: typed_stocks
SELECT store_id, product_id, $whole(quantity) AS quantity FROM stocks

-- view: accepted_stocks
SELECT * FROM typed_stocks WHERE COLUMNS(*) IS NOT NULL AND quantity >= 0

-- view: typed_lines
SELECT *, quantity::DECIMAL(20, 0) * list_price * (1 - discount) AS amount
FROM (
    SELECT order_id, item_id, product_id, $whole(quantity) AS quantity,
        $number(list_price) AS list_price, $number(discount) AS discount
    FROM order_items
)

-- view: accepted_lines
SELECT * FROM typed_lines
WHERE COLUMNS(*) IS NOT NULL AND quantity > 0 AND list_price >= 0 AND discount BETWEEN 0 AND 1

-- view: dated_lines
SELECT * FROM accepted_lines JOIN dated_orders USING (order_id)
