SELECT 'sales' AS report, if(gate.status = 'success', 'published', 'blocked') AS status, rows.*
FROM validate_all_tables gate LEFT JOIN category_sales_analysis AS rows ON gate.status = 'success'
WHERE task = 'category_sales_analysis' AND row_count IS DISTINCT FROM 0
UNION ALL BY NAME
SELECT 'stocks' AS report, if(gate.status = 'success', 'published', 'blocked') AS status, rows.*
FROM validate_all_tables gate LEFT JOIN category_stocks_analysis AS rows ON gate.status = 'success'
WHERE task = 'category_stocks_analysis' AND row_count IS DISTINCT FROM 0
