WITH notified AS (
    SELECT InvoiceNumber, count(*) AS message_count, coalesce(sum(TotalAmount), 0) AS notified_amount
    FROM topic_invoices
    WHERE InvoiceNumber IS NOT NULL
    GROUP BY InvoiceNumber
), flattened AS (
    SELECT InvoiceNumber, count(*) AS lines, sum(TotalValue) AS amount
    FROM payload_lines
    WHERE origin.route = 'topic'
    GROUP BY InvoiceNumber
)
SELECT InvoiceNumber, CASE WHEN lines IS NULL THEN 'no_lines' ELSE 'amount_differs' END AS finding,
       message_count, coalesce(lines, 0) AS line_count, notified_amount, coalesce(amount, 0) AS line_amount
FROM notified LEFT JOIN flattened USING (InvoiceNumber)
WHERE lines IS NULL OR abs(notified_amount - coalesce(amount, 0)) > 0.01
