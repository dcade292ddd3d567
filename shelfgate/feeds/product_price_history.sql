SELECT product_id, (row_number() OVER in_time)::INT AS version, price::DOUBLE AS list_price,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM (
    SELECT * FROM catalogue_prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY changed_at)
)
WINDOW in_time AS (PARTITION BY product_id ORDER BY changed_at)
