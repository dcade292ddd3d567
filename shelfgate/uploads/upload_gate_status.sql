WITH cells AS (
    SELECT file_id, table_name, id_column, name, fields[list_position(header, name)] AS text,
        CASE WHEN ends_with(name, '_id') THEN $id(text)
            WHEN name = 'quantity' THEN $whole(text)
            WHEN name IN ('list_price', 'discount') THEN $number(text)
            ELSE length(text) END AS number
    FROM (SELECT *, unnest(required) AS name FROM upload_records)
), value_faults AS (
    SELECT file_id,
        CASE WHEN count(number) < count(*) THEN 'null_value'
            WHEN count(*) FILTER (name = id_column)
                > count(DISTINCT number) FILTER (name = id_column) THEN 'duplicate_id'
            WHEN bool_or(name = 'email' AND text NOT LIKE '%@%') THEN 'bad_email'
            WHEN bool_or(
                name IN ('quantity', 'list_price', 'discount') AND number < 0
                OR name = 'discount' AND number > 1
                OR name = 'quantity' AND table_name = 'order_items' AND number = 0
            ) THEN 'out_of_range' END AS fault
    FROM cells
    GROUP BY file_id
), own AS (
    SELECT u.upload_id, task, ancestors,
        CASE WHEN task LIKE '%sales_analysis' AND u.upload_id NOT IN (
                SELECT upload_id FROM split_files
                WHERE table_name = 'products' AND 'list_price' IN header
            ) THEN 'missing_column'
            WHEN task LIKE '%analysis' THEN NULL
            WHEN h.file_id IS NULL THEN 'no_file'
            WHEN malformed_count > 0 THEN 'malformed'
            WHEN record_count = 0 THEN 'empty'
            WHEN missing_columns <> '' THEN 'missing_column'
            ELSE fault END AS failure
    FROM (SELECT DISTINCT upload_id FROM upload_files) u
    JOIN task_ancestors ON true
    LEFT JOIN export_kinds k ON k.table_name = task
    LEFT JOIN upload_header_check h ON h.upload_id = u.upload_id AND h.file_name = k.file_name
    LEFT JOIN value_faults v ON v.file_id = h.file_id
)
SELECT t.upload_id, t.task,
    CASE WHEN count(above.failure) > 0 THEN 'upstream_failed'
        WHEN t.failure IS NOT NULL THEN 'failed' ELSE 'success' END AS status,
    if(status = 'failed', t.failure, NULL) AS reason
FROM own t LEFT JOIN own above ON above.upload_id = t.upload_id AND above.task IN t.ancestors
GROUP BY t.upload_id, t.task, t.failure
