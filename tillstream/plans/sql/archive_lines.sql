-- The flat lines of the archive.
SELECT invoicenumber AS InvoiceNumber, createdtime AS CreatedTime, storeid AS StoreID, posid AS PosID,
       customertype AS CustomerType, paymentmethod AS PaymentMethod, deliverytype AS DeliveryType,
       deliveryaddress.city AS City, deliveryaddress.state AS State, deliveryaddress.pincode AS PinCode,
       item.itemcode AS ItemCode, item.itemdescription AS ItemDescription, item.itemprice AS ItemPrice,
       item.itemqty AS ItemQty, item.totalvalue AS TotalValue
FROM (SELECT *, unnest(invoicelineitems) AS item FROM invoices)
