SELECT *, stock_quantity * 90 / nullif(sold_quantity, 0) AS days_of_cover,
    sold_quantity / nullif(sold_quantity + stock_quantity, 0) AS sell_through
FROM (
    SELECT product_id,
        (
            SELECT coalesce(sum(quantity), 0)::BIGINT FROM accepted_stocks
            WHERE product_id = p.product_id
        ) AS stock_quantity,
        (
            SELECT coalesce(sum(quantity), 0)::BIGINT FROM dated_lines
            WHERE product_id = p.product_id AND DATE '2024-12-31' - order_day BETWEEN 0 AND 89
        ) AS sold_quantity
    FROM accepted_products p
)
