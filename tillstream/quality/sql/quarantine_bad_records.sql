-- A value is mistyped if the payload holds it but decoding gave null.
WITH lost AS (
    SELECT *, list_concat(
        [
            CASE WHEN CreatedTime IS NULL THEN doc ->> 'CreatedTime' END,
            CASE WHEN TotalAmount IS NULL THEN doc ->> 'TotalAmount' END,
            CASE WHEN NumberOfItems IS NULL THEN doc ->> 'NumberOfItems' END,
            CASE WHEN CGST IS NULL THEN doc ->> 'CGST' END,
            CASE WHEN SGST IS NULL THEN doc ->> 'SGST' END,
            CASE WHEN CESS IS NULL THEN doc ->> 'CESS' END,
            CASE WHEN DeliveryAddress IS NULL THEN doc ->> 'DeliveryAddress' END,
            CASE WHEN InvoiceLineItems IS NULL THEN doc ->> 'InvoiceLineItems' END
        ],
        [
            coalesce(
                CASE WHEN InvoiceLineItems[place] IS NULL THEN item ->> '$' END,
                CASE WHEN InvoiceLineItems[place].ItemPrice IS NULL THEN item ->> 'ItemPrice' END,
                CASE WHEN InvoiceLineItems[place].ItemQty IS NULL THEN item ->> 'ItemQty' END,
                CASE WHEN InvoiceLineItems[place].TotalValue IS NULL THEN item ->> 'TotalValue' END
            )
            FOR item, place IN json_extract(doc, '$.InvoiceLineItems[*]')
        ]
    ) AS lost_values
    FROM topic_invoices
)
SELECT partition_no, record_offset,
       CASE WHEN record_value IS NULL OR regexp_full_match(payload, ' *') THEN 'no_payload'
            WHEN doc IS NULL THEN 'not_json'
            WHEN list_count(lost_values) > 0 THEN 'mistyped'
            WHEN InvoiceNumber IS NULL THEN 'no_number'
            WHEN coalesce(len(InvoiceLineItems), 0) = 0 THEN 'no_items' END AS reason,
       octet_length(record_value) AS payload_bytes
FROM lost
WHERE reason IS NOT NULL
