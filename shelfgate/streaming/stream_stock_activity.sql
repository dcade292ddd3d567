SELECT store_id, changed_at::DATE AS change_day, count(*) AS update_count,
    count(*) FILTER (deleted) AS deleted_count,
    count(*) FILTER (NOT deleted AND quantity = 0) AS zero_count,
    count(*) FILTER (arrived_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM usable_stock_updates
GROUP BY ALL
