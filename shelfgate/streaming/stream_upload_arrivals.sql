SELECT upload_id, count(file_id)::INT AS file_count, sum(strlen(body))::BIGINT AS total_bytes,
    min(arrived_at) AS first_arrived_at,
    if(count(file_id) = 9, max(arrived_at), NULL) AS completed_at,
    coalesce(
        string_agg(file_name, ',' ORDER BY file_name) FILTER (file_id IS NULL), ''
    ) AS missing_files
FROM (SELECT DISTINCT upload_id FROM upload_files)
JOIN export_kinds ON true
LEFT JOIN upload_files USING (upload_id, file_name)
GROUP BY upload_id
HAVING count(file_id) > 0
