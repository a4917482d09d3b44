-- Versions that tie in time, total and origin are told apart by their other fields, in schema order.
SELECT InvoiceNumber, CreatedTime, TotalAmount, origin, StoreID,
       coalesce(len(InvoiceLineItems), 0)::INTEGER AS line_count
FROM (SELECT *, 'topic' AS origin FROM topic_invoices UNION ALL BY NAME SELECT *, 'archive' AS origin FROM invoices)
WHERE InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY InvoiceNumber
    ORDER BY CreatedTime DESC, TotalAmount DESC, origin, StoreID DESC, PosID DESC, CashierID DESC,
             CustomerType DESC, CustomerCardNo DESC, NumberOfItems DESC, PaymentMethod DESC, CGST DESC,
             SGST DESC, CESS DESC, DeliveryType DESC, DeliveryAddress DESC, InvoiceLineItems DESC
) = 1
