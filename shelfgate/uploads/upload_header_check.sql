SELECT file_id, upload_id, file_name,
    len(records[2:]) AS record_count,
    len(list_filter(records, lambda fields: len(fields) > len(header))) AS malformed_count,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    record_count > 0 AND malformed_count = 0 AND missing = [] AS loadable
FROM split_files
