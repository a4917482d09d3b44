-- The flat lines of both routes, each with the origin of its payload and its place on the invoice.
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
       DeliveryAddress.City AS City, DeliveryAddress.State AS State, DeliveryAddress.PinCode AS PinCode,
       unnest(InvoiceLineItems, recursive := true),
       {
           'route': route, 'file_name': file_name, 'record_time': record_time, 'partition_no': partition_no,
           'record_offset': record_offset, 'item_no': generate_subscripts(InvoiceLineItems, 1)
       } AS origin
FROM decoded_payloads
