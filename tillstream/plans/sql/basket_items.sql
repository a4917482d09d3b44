-- The distinct items of each invoice number.
SELECT DISTINCT InvoiceNumber, ItemCode
FROM archive_lines
WHERE InvoiceNumber IS NOT NULL AND ItemCode IS NOT NULL
