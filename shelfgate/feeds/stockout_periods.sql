WITH counts AS (
    SELECT *, NOT deleted AND quantity = 0 AS is_zero FROM usable_stock_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY store_id, product_id, changed_at)
)
SELECT z.store_id, z.product_id, min(z.changed_at) AS started_at, e.changed_at AS ended_at,
    CASE WHEN e.deleted THEN 'dropped' WHEN NOT e.deleted THEN 'restocked' END AS ended_by,
    count(*) AS zero_counts
FROM (FROM counts WHERE is_zero) z
ASOF LEFT JOIN (FROM counts WHERE NOT is_zero) e
    ON z.store_id = e.store_id AND z.product_id = e.product_id AND z.changed_at < e.changed_at
GROUP BY ALL
