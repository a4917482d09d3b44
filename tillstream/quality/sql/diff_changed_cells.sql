WITH single AS (
    SELECT * FROM (SELECT DISTINCT * FROM archive_and_ledger)
    QUALIFY count(*) OVER (PARTITION BY is_left, InvoiceNumber) = 1
), cells AS (
    SELECT is_left, InvoiceNumber, field, text_value
    FROM single UNPIVOT INCLUDE NULLS (text_value FOR field IN (
        StoreID, PosID, CashierID, CustomerType, CustomerCardNo, PaymentMethod, DeliveryType
    ))
    UNION ALL BY NAME
    SELECT is_left, InvoiceNumber, field, number_value
    FROM single UNPIVOT INCLUDE NULLS (number_value FOR field IN (
        CreatedTime, TotalAmount, NumberOfItems, CGST, SGST, CESS
    ))
)
SELECT InvoiceNumber, field, l.text_value AS left_text, r.text_value AS right_text,
       l.number_value AS left_number, r.number_value AS right_number
FROM cells AS l JOIN cells AS r USING (InvoiceNumber, field)
WHERE l.is_left AND NOT r.is_left
  AND (l.text_value IS DISTINCT FROM r.text_value OR l.number_value IS DISTINCT FROM r.number_value)
