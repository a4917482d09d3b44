WITH stored AS (
    SELECT is_left, column_name,
           CASE WHEN column_type LIKE '%[]' THEN 'array'
                WHEN column_type LIKE 'STRUCT%' THEN 'struct'
                WHEN column_type = 'VARCHAR' THEN 'string'
                WHEN column_type = 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS kind
    FROM (
        SELECT true AS is_left, * FROM (DESCRIBE invoices)
        UNION ALL
        SELECT false, * FROM (DESCRIBE invoice_ledger)
    )
)
SELECT column_name, max(kind) FILTER (is_left) AS left_type, max(kind) FILTER (NOT is_left) AS right_type,
       CASE WHEN right_type IS NULL THEN 'only_left'
            WHEN left_type IS NULL THEN 'only_right'
            WHEN left_type <> right_type THEN 'type_differs'
            ELSE 'same' END AS status
FROM stored
GROUP BY column_name
