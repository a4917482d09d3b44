-- The current version of each numbered invoice on the topic.
SELECT * FROM topic_invoices
WHERE InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY InvoiceNumber
    ORDER BY CreatedTime DESC NULLS LAST, record_time DESC, partition_no DESC, record_offset DESC
) = 1
