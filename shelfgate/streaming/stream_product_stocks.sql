SELECT *, $rounded(total_quantity, store_coverage) AS avg_stock_per_store
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS total_quantity, count(*) AS store_coverage
    FROM stock_upsert JOIN accepted_products USING (product_id)
    GROUP BY ALL
)
