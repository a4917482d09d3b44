-- The scalar invoice fields of the archive (is_left) and of the ledger.
SELECT is_left, invoicenumber AS InvoiceNumber, createdtime AS CreatedTime, storeid AS StoreID, posid AS PosID,
       cashierid AS CashierID, customertype AS CustomerType, customercardno AS CustomerCardNo,
       totalamount AS TotalAmount, numberofitems::BIGINT AS NumberOfItems, paymentmethod AS PaymentMethod,
       cgst AS CGST, sgst AS SGST, cess AS CESS, deliverytype AS DeliveryType
FROM (SELECT true AS is_left, * FROM invoices UNION ALL BY NAME SELECT false AS is_left, * FROM invoice_ledger)
