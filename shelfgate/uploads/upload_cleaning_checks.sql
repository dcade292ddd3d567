WITH checked AS (
    SELECT * REPLACE (if(
        own_name IN filled AND ends_with(own_name, '_id')
            OR role IN ('stocks.store_id', 'stocks.product_id'),
        $id(value)::VARCHAR, value
    ) AS value)
    FROM cleaned_cells JOIN cleaner_demands USING (table_name)
), per_column AS (
    SELECT file_id, column_no, column_name, role, own_name = id_column AS is_key,
        bool_or(value IS NULL AND (own_name IN filled OR table_name IN ('customers', 'stocks')))
            AS has_null,
        count(DISTINCT value) < count(*) AS repeats,
        min(try_cast(value AS DOUBLE)) AS lowest
    FROM checked
    GROUP BY ALL
), faults AS (
    SELECT file_id,
        string_agg(column_name, ',' ORDER BY column_no) FILTER (has_null) AS offending,
        CASE WHEN bool_or(has_null) THEN 'null_value'
            WHEN bool_or(repeats AND is_key) THEN 'duplicate_id'
            WHEN bool_or(repeats AND role = 'staffs.email') THEN 'duplicate_email'
            WHEN bool_or(role = 'stocks.quantity' AND lowest < 0 OR lowest <= 0 AND role IN (
                'order_items.quantity', 'order_items.list_price', 'products.list_price'
            )) THEN 'out_of_range' END AS fault
    FROM per_column
    GROUP BY file_id
)
SELECT file_id, f.upload_id, f.file_name, record_count,
    CASE WHEN len(records) = 0 THEN 'no_header'
        WHEN malformed_count > 0 THEN 'malformed'
        WHEN NOT list_has_all(header, filled || also_needed) THEN 'missing_column'
        ELSE coalesce(fault, 'passed') END AS outcome,
    if(outcome = 'null_value', offending, NULL) AS null_columns
FROM split_files f JOIN cleaner_demands USING (table_name)
JOIN upload_header_check USING (file_id) LEFT JOIN faults USING (file_id)
