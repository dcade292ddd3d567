-- view: export_kinds
SELECT * FROM (VALUES
    ('brands', 'brands.csv', 'brand_id', ['brand_id', 'brand_name']),
    ('categories', 'categories.csv', 'category_id', ['category_id', 'category_name']),
    (
        'products', 'products.csv', 'product_id',
        ['brand_id', 'category_id', 'product_id', 'product_name']
    ),
    ('stores', 'stores.csv', 'store_id', ['store_id', 'store_name']),
    ('staffs', 'staffs.csv', 'staff_id', ['email', 'first_name', 'last_name', 'staff_id']),
    ('stocks', 'stocks.csv', NULL, ['product_id', 'quantity', 'store_id']),
    (
        'customers', 'customers.csv', 'customer_id',
        ['customer_id', 'email', 'first_name', 'last_name']
    ),
    (
        'customer_orders', 'orders.csv', 'order_id',
        ['customer_id', 'order_date', 'order_id', 'order_status']
    ),
    (
        'order_items', 'order_items.csv', NULL,
        ['discount', 'item_id', 'list_price', 'order_id', 'product_id', 'quantity']
    )
) AS kinds (table_name, file_name, id_column, required)

-- view: split_files
SELECT * EXCLUDE (body), coalesce(records[1], []) AS header,
    list_filter(required, lambda name: NOT list_contains(coalesce(records[1], []), name)) AS missing
FROM (
    SELECT *, list_transform(
        regexp_extract_all(regexp_replace(body, '^\x{feff}', ''), '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        )
    ) AS records
    FROM upload_files JOIN export_kinds USING (file_name)
)

-- view: upload_records
SELECT * EXCLUDE (raw), len(raw) > len(header) AS malformed,
    list_transform(raw, lambda f: if(
        len(raw) > len(header)
            OR f IN ('', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None'),
        NULL, f
    )) AS fields
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS raw, unnest(range(len(records))) AS record_no
    FROM split_files
)
WHERE record_no > 0

-- view: cleaner_demands
SELECT * FROM (VALUES
    ('brands', ['brand_id', 'brand_name'], []),
    ('categories', ['category_id', 'category_name'], []),
    ('products', ['product_id', 'product_name', 'list_price'], ['model_year']),
    ('stores', ['store_id', 'store_name'], ['phone', 'email', 'street', 'city', 'state', 'zip_code']),
    ('staffs', ['staff_id', 'first_name', 'last_name', 'email'], []),
    ('stocks', ['quantity'], []),
    ('customers', ['customer_id', 'first_name', 'last_name', 'email'], []),
    (
        'customer_orders', ['order_id', 'customer_id', 'order_status'],
        ['order_date', 'required_date', 'shipped_date']
    ),
    ('order_items', ['order_id', 'item_id', 'product_id', 'quantity'], ['list_price', 'discount'])
) AS demands (table_name, filled, also_needed)

-- view: cleaned_cells
SELECT *,
    CASE WHEN role IN ('stocks.quantity', 'order_items.quantity', 'products.model_year')
            THEN $whole(text)::VARCHAR
        WHEN role IN ('order_items.list_price', 'products.list_price') THEN $number(text)::VARCHAR
        WHEN role = 'order_items.discount'
            THEN (0 * $number(text) + least(greatest($number(text), 0), 1))::VARCHAR
        WHEN role SIMILAR TO 'customer_orders\.(order|required|shipped)_date'
            THEN $time(text)::VARCHAR
        WHEN role SIMILAR TO 'brands\.brand_name|categories\.category_name|products\.product_name'
            OR role SIMILAR TO 'stores\.(store_name|street|city)'
            OR role SIMILAR TO '(staffs|customers)\.(first|last)_name' THEN $title(text)
        WHEN role SIMILAR TO '(stores|staffs|customers)\.email' THEN lower($strip(text))
        WHEN role IN ('stores.state', 'customer_orders.order_status') THEN $upper(text)
        WHEN role IN ('stores.phone', 'stores.zip_code') THEN $strip(text)
        ELSE text END AS value
FROM (
    SELECT *, header[column_no] AS column_name, fields[column_no] AS text,
        if(list_position(header, column_name) = column_no, column_name, '') AS own_name,
        table_name || '.' || own_name AS role
    FROM (SELECT *, unnest(range(1, len(header) + 1))::INT AS column_no FROM upload_records)
)
