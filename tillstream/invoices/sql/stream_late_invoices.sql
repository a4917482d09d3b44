SELECT partition_no, record_offset, InvoiceNumber, CreatedTime,
       max(CreatedTime) OVER (
           PARTITION BY partition_no ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) - CreatedTime AS behind_ms
FROM topic_invoices
WHERE CreatedTime >= epoch_ms(TIMESTAMP '2000-01-01') AND CreatedTime < epoch_ms(TIMESTAMP '2100-01-01')
QUALIFY behind_ms > 3600000
