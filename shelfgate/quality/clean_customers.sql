SELECT *, count(*) OVER () = (
    SELECT count(DISTINCT customer_id) FROM cleaned_customers WHERE COLUMNS(*) IS NOT NULL
) AS published
FROM cleaned_customers
