SELECT customercardno AS CustomerCardNo, createdtime AS CreatedTime, invoicenumber AS InvoiceNumber,
       totalamount * 0.2 AS EarnedLoyaltyPoints,
       0.2 * sum(totalamount) OVER (PARTITION BY customercardno ORDER BY createdtime) AS balance
FROM invoices
WHERE customercardno IS NOT NULL AND createdtime IS NOT NULL AND isfinite(totalamount)
