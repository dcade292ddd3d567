WITH earlier AS (
    SELECT product_id, sum(quantity)::BIGINT AS old_quantity,
        count(DISTINCT store_id) AS old_coverage
    FROM accepted_stocks GROUP BY ALL
), later AS (
    SELECT product_id, sum(quantity)::BIGINT AS new_quantity, count(*) AS new_coverage
    FROM stock_upsert GROUP BY ALL
)
SELECT product_id,
    CASE WHEN old_coverage IS NULL THEN 'added'
        WHEN new_coverage IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_quantity, new_quantity, old_coverage, new_coverage
FROM earlier FULL JOIN later USING (product_id)
WHERE product_id IN (SELECT product_id FROM accepted_products)
    AND (old_quantity, old_coverage) IS DISTINCT FROM (new_quantity, new_coverage)
