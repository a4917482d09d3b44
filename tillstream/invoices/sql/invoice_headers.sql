SELECT invoicenumber AS InvoiceNumber, createdtime AS CreatedTime, storeid AS StoreID, posid AS PosID,
       customertype AS CustomerType, paymentmethod AS PaymentMethod, deliverytype AS DeliveryType,
       deliveryaddress.city AS City, deliveryaddress.state AS State, deliveryaddress.pincode AS PinCode
FROM invoices
