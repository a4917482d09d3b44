WITH known AS (
    SELECT [
        'InvoiceNumber', 'CreatedTime', 'StoreID', 'PosID', 'CashierID', 'CustomerType', 'CustomerCardNo',
        'TotalAmount', 'NumberOfItems', 'PaymentMethod', 'CGST', 'SGST', 'CESS', 'DeliveryType',
        'DeliveryAddress', 'InvoiceLineItems'
    ]
    || ['DeliveryAddress.' || k FOR k IN ['AddressLine', 'City', 'State', 'PinCode', 'ContactNumber']]
    || ['InvoiceLineItems[].' || k FOR k IN ['ItemCode', 'ItemDescription', 'ItemPrice', 'ItemQty', 'TotalValue']]
    AS paths
), seen AS (
    SELECT epoch_ms(epoch_ms(record_time))::DATE AS record_day, unnest(list_distinct(list_concat(
        json_keys(doc),
        ['DeliveryAddress.' || k FOR k IN json_keys(doc, '$.DeliveryAddress')],
        ['InvoiceLineItems[].' || k FOR k IN flatten(json_keys(doc, '$.InvoiceLineItems[*]'))]
    ))) AS path
    FROM topic_invoices
)
SELECT path, count(*) AS record_count, min(record_day) AS first_day, max(record_day) AS last_day,
       lower(path) IN (SELECT lower(unnest(paths)) FROM known) AS wrong_case
FROM seen
WHERE path NOT IN (SELECT unnest(paths) FROM known)
GROUP BY path
