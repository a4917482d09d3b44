-- The landed files, numbered from 0 in the order of their arrival.
SELECT file_name, row_number() OVER (ORDER BY min(landed_at), file_name) - 1 AS batch_no
FROM invoice_files
GROUP BY file_name
