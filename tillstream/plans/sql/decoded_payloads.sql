-- Every payload with its typed invoice fields. A value of the wrong type is null; text fields take anything.
SELECT *,
    doc ->> 'InvoiceNumber' AS InvoiceNumber,
    CASE WHEN json_type(doc, 'CreatedTime') LIKE '%BIGINT'
         THEN TRY_CAST(doc ->> 'CreatedTime' AS BIGINT) END AS CreatedTime,
    doc ->> 'StoreID' AS StoreID,
    doc ->> 'PosID' AS PosID,
    doc ->> 'CashierID' AS CashierID,
    doc ->> 'CustomerType' AS CustomerType,
    doc ->> 'CustomerCardNo' AS CustomerCardNo,
    TRY_CAST((doc -> 'TotalAmount')::VARCHAR AS DOUBLE) AS TotalAmount,
    CASE WHEN json_type(doc, 'NumberOfItems') LIKE '%BIGINT'
         THEN TRY_CAST(doc ->> 'NumberOfItems' AS INTEGER) END AS NumberOfItems,
    doc ->> 'PaymentMethod' AS PaymentMethod,
    TRY_CAST((doc -> 'CGST')::VARCHAR AS DOUBLE) AS CGST,
    TRY_CAST((doc -> 'SGST')::VARCHAR AS DOUBLE) AS SGST,
    TRY_CAST((doc -> 'CESS')::VARCHAR AS DOUBLE) AS CESS,
    doc ->> 'DeliveryType' AS DeliveryType,
    CASE WHEN json_type(doc, 'DeliveryAddress') = 'OBJECT' THEN {
        'AddressLine': doc ->> '$.DeliveryAddress.AddressLine',
        'City': doc ->> '$.DeliveryAddress.City',
        'State': doc ->> '$.DeliveryAddress.State',
        'PinCode': doc ->> '$.DeliveryAddress.PinCode',
        'ContactNumber': doc ->> '$.DeliveryAddress.ContactNumber'
    } END AS DeliveryAddress,
    CASE WHEN json_type(doc, 'InvoiceLineItems') = 'ARRAY' THEN [
        CASE WHEN json_type(item) = 'OBJECT' THEN {
            'ItemCode': item ->> 'ItemCode',
            'ItemDescription': item ->> 'ItemDescription',
            'ItemPrice': TRY_CAST((item -> 'ItemPrice')::VARCHAR AS DOUBLE),
            'ItemQty': CASE WHEN json_type(item, 'ItemQty') LIKE '%BIGINT'
                            THEN TRY_CAST(item ->> 'ItemQty' AS INTEGER) END,
            'TotalValue': TRY_CAST((item -> 'TotalValue')::VARCHAR AS DOUBLE)
        } END
        FOR item IN json_extract(doc, '$.InvoiceLineItems[*]')
    ] END AS InvoiceLineItems
FROM payloads
