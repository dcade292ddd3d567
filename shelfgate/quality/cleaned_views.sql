-- view: cleaned_brands
SELECT brand_id, $title(brand_name) AS brand_name FROM brands

-- view: cleaned_categories
SELECT category_id, $title(category_name) AS category_name FROM categories

-- view: cleaned_products
SELECT * REPLACE (
    $title(product_name) AS product_name,
    $whole(model_year)::INT AS model_year,
    $number(list_price) AS list_price
)
FROM products

-- view: cleaned_stores
SELECT store_id, $title(store_name) AS store_name, $strip(phone) AS phone,
    lower($strip(email)) AS email, $title(street) AS street, $title(city) AS city,
    $upper(state) AS state, $strip(zip_code) AS zip_code
FROM stores

-- view: cleaned_staffs
SELECT * REPLACE (
    $title(first_name) AS first_name, $title(last_name) AS last_name, lower($strip(email)) AS email
)
FROM staffs

-- view: cleaned_customers
SELECT * REPLACE (
    $title(first_name) AS first_name, $title(last_name) AS last_name, lower($strip(email)) AS email
)
FROM customers

-- view: cleaned_orders
SELECT * REPLACE (
    $upper(order_status) AS order_status,
    $time(order_date) AS order_date,
    $time(required_date) AS required_date,
    $time(shipped_date) AS shipped_date
)
FROM customer_orders

-- view: cleaned_lines
SELECT order_id, item_id, product_id, quantity, list_price,
    CASE WHEN discount < 0 THEN 0 WHEN discount > 1 THEN 1 ELSE discount END AS discount
FROM typed_lines
