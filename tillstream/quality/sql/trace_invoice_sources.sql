SELECT InvoiceNumber,
       count(*) FILTER (route = 'archive') AS in_archive, count(*) FILTER (route = 'ledger') AS in_ledger,
       count(*) FILTER (route = 'topic') AS in_topic, count(*) FILTER (route = 'files') AS in_files
FROM (
    SELECT InvoiceNumber, route FROM decoded_payloads
    UNION ALL SELECT invoicenumber, 'archive' FROM invoices
    UNION ALL SELECT invoicenumber, 'ledger' FROM invoice_ledger
)
WHERE InvoiceNumber IS NOT NULL
GROUP BY InvoiceNumber
