-- The text of every topic record and landed line, and as doc the JSON object that it holds, if any.
SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
FROM (
    SELECT 'topic' AS route, partition_no, record_offset, record_time, record_value,
           TRY(decode(record_value)) AS payload
    FROM invoice_topic
    UNION ALL BY NAME
    SELECT 'files' AS route, file_name, line_no, landed_at, line_text AS payload
    FROM invoice_files
)
