WITH passed AS (
    SELECT *,
        role SIMILAR TO 'order_items\.(quantity|list_price|discount)'
            OR role IN ('stocks.quantity', 'products.model_year', 'products.list_price') AS is_number,
        role SIMILAR TO 'customer_orders\.(order|required|shipped)_date' AS is_time
    FROM cleaned_cells
    WHERE file_id IN (SELECT file_id FROM upload_cleaning_checks WHERE outcome = 'passed')
)
SELECT file_id, record_no, column_no, column_name,
    if(is_number OR is_time, NULL, value) AS text_value,
    if(is_number, value, NULL)::DOUBLE AS number_value,
    if(is_time, value, NULL)::TIMESTAMP AS time_value
FROM passed
