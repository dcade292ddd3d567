SELECT *, (
    SELECT count(*) = count(DISTINCT store_id) AND count(*) = count(store_name) FROM cleaned_stores
) AS published
FROM cleaned_stores
