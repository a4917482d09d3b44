SELECT invoicenumber AS InvoiceNumber, item.itemcode AS ItemCode, item.itemdescription AS ItemDescription,
       item.itemprice AS ItemPrice, item.itemqty AS ItemQty, item.totalvalue AS TotalValue, item_no
FROM (
    SELECT *, unnest(invoicelineitems) AS item, generate_subscripts(invoicelineitems, 1)::INTEGER AS item_no
    FROM invoices
)
