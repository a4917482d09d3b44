SELECT invoicenumber AS InvoiceNumber, customercardno AS CustomerCardNo, totalamount AS TotalAmount,
       totalamount * 0.2 AS EarnedLoyaltyPoints
FROM invoices
