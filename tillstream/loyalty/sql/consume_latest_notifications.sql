SELECT InvoiceNumber AS "key", count(*) OVER (PARTITION BY InvoiceNumber) AS message_count,
       CustomerCardNo, TotalAmount, TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM topic_invoices
WHERE InvoiceNumber IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY InvoiceNumber
    ORDER BY record_time DESC, TotalAmount DESC NULLS LAST, CustomerCardNo DESC NULLS LAST
) = 1
