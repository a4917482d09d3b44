SELECT coalesce(sent.InvoiceNumber, landed.InvoiceNumber) AS InvoiceNumber,
       CASE WHEN landed.route IS NULL THEN 'topic_only'
            WHEN sent.route IS NULL THEN 'file_only'
            ELSE 'matched' END AS status,
       sent.partition_no, sent.record_offset, landed.file_name, landed.line_no
FROM (SELECT * FROM topic_invoices WHERE InvoiceNumber IS NOT NULL) AS sent
FULL JOIN (SELECT * FROM file_invoices WHERE InvoiceNumber IS NOT NULL) AS landed
    ON sent.InvoiceNumber = landed.InvoiceNumber
   AND epoch_us(landed.landed_at) - epoch_us(sent.record_time) BETWEEN 0 AND 7 * 86400000000
