SELECT 'sample' AS dataset, 'csv' AS "format", 5 AS column_count, count(*) AS row_count FROM card_rows
UNION ALL SELECT 'invoices_json', 'json', 16, count(*) FROM file_invoices
UNION ALL SELECT 'invoices_parquet', 'parquet', 16, count(*) FROM invoices
