WITH checks (InvoiceNumber, "rule", item_no, stated, expected) AS (
    SELECT invoicenumber, 'line_value', place::INTEGER, item.totalvalue, item.itemprice * item.itemqty
    FROM (
        SELECT *, unnest(invoicelineitems) AS item, generate_subscripts(invoicelineitems, 1) AS place
        FROM invoices
    )
    UNION ALL
    SELECT invoicenumber, 'item_count', NULL, numberofitems, coalesce(len(invoicelineitems), 0) FROM invoices
    UNION ALL
    SELECT invoicenumber, 'total', NULL, totalamount,
           coalesce(list_sum([item.totalvalue FOR item IN invoicelineitems]), 0)
    FROM invoices
    UNION ALL SELECT invoicenumber, 'cgst', NULL, cgst, totalamount * 0.025 FROM invoices
    UNION ALL SELECT invoicenumber, 'sgst', NULL, sgst, totalamount * 0.025 FROM invoices
    UNION ALL SELECT invoicenumber, 'cess', NULL, cess, totalamount * 0.00125 FROM invoices
)
SELECT * FROM checks WHERE isfinite(stated) AND isfinite(expected) AND abs(stated - expected) > 0.01
