WITH leads AS (
    SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CashierID, CustomerType, CustomerCardNo, TotalAmount,
           NumberOfItems, PaymentMethod, CGST, SGST, CESS, DeliveryType, DeliveryAddress, InvoiceLineItems,
           sum(CASE route WHEN 'topic' THEN 1 ELSE -1 END) AS surplus
    FROM decoded_payloads
    GROUP BY ALL
)
SELECT InvoiceNumber, sum(greatest(surplus, 0))::BIGINT AS only_topic,
       sum(greatest(-surplus, 0))::BIGINT AS only_files
FROM (SELECT * FROM leads EXCEPT SELECT * FROM leads WHERE COLUMNS(* EXCLUDE (surplus)) IS NULL)
WHERE surplus <> 0
GROUP BY InvoiceNumber
