SELECT partition_no, record_offset, InvoiceNumber, CreatedTime, StoreID, PosID, CashierID, CustomerType,
       CustomerCardNo, TotalAmount, NumberOfItems, PaymentMethod, CGST, SGST, CESS, DeliveryType
FROM topic_invoices
