SELECT file_name, batch_no, count(line_no) AS record_count,
       coalesce(sum(len(InvoiceLineItems)), 0)::BIGINT AS line_count
FROM file_batches LEFT JOIN file_invoices USING (file_name)
GROUP BY ALL
