SELECT *, (
    SELECT count(*) = count(DISTINCT category_id) AND count(*) = count(category_name)
    FROM cleaned_categories
) AS published
FROM cleaned_categories
