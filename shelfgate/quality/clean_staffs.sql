SELECT *, (
    SELECT count(*) = count(DISTINCT staff_id) AND count(*) = count(DISTINCT email)
        AND count(*) = count(first_name || last_name)
    FROM cleaned_staffs
) AS published
FROM cleaned_staffs
