SELECT *, $rounded(total_quantity, store_coverage) AS avg_stock_per_store
FROM (
    SELECT product_id, product_name, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        count(DISTINCT store_id) AS store_coverage
    FROM typed_stocks JOIN products USING (product_id)
    WHERE product_name IS NOT NULL
    GROUP BY ALL
)
