SELECT *, (
    SELECT count(*) = count(DISTINCT brand_id) AND count(*) = count(brand_name) FROM cleaned_brands
) AS published
FROM cleaned_brands
