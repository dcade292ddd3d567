WITH received (feed, update_id, changed_at, arrived_at, usable) AS (
    SELECT 'stock_updates', update_id, changed_at, arrived_at,
        update_id IN (SELECT update_id FROM usable_stock_updates)
    FROM stock_updates
    UNION ALL
    SELECT 'product_updates', update_id, changed_at, arrived_at,
        update_id IN (SELECT update_id FROM usable_product_updates)
    FROM product_updates
)
SELECT feed, arrived_at::DATE AS arrival_day, count(DISTINCT update_id) AS message_count,
    count(*) - count(DISTINCT update_id) AS copy_count,
    count(DISTINCT update_id) FILTER (NOT usable) AS unusable_count,
    max(arrived_at::DATE - changed_at::DATE)::INT AS max_days_late
FROM received
GROUP BY ALL
