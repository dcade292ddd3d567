SELECT customer_id,
    CASE WHEN COLUMNS(* EXCLUDE (customer_id))
        NOT IN ('', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None')
        THEN COLUMNS(* EXCLUDE (customer_id)) END
FROM customers
