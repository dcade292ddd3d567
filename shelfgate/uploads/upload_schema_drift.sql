WITH cells AS (
    SELECT named.*, record_no, fields[list_position(header, column_name)] AS value
    FROM (SELECT DISTINCT file_id, file_name, unnest(header) AS column_name FROM split_files) named
    LEFT JOIN upload_records r ON r.file_id = named.file_id AND NOT malformed
    WHERE column_name <> ''
), per_file AS (
    SELECT file_name, column_name, count(record_no) - count(value) AS gaps,
        CASE WHEN count(value) = 0 THEN 'empty'
            WHEN gaps = 0 AND bool_and(regexp_full_match($strip(value), '[+-]?\d+')) THEN 'integer'
            WHEN bool_and($numeric(value)) THEN 'float'
            ELSE 'text' END AS inferred_type
    FROM cells
    GROUP BY file_id, file_name, column_name
)
SELECT file_name, column_name, inferred_type,
    count(*) AS file_count, sum(gaps)::BIGINT AS null_count
FROM per_file
GROUP BY ALL
