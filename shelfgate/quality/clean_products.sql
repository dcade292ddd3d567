SELECT * REPLACE (list_price::DOUBLE AS list_price), (
    SELECT count(*) = count(DISTINCT product_id)
        AND count(*) = count(product_name) FILTER (list_price > 0)
    FROM cleaned_products
) AS published
FROM cleaned_products
