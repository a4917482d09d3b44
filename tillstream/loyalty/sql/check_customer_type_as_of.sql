SELECT sale.invoicenumber AS InvoiceNumber, sale.createdtime AS CreatedTime,
       sale.customercardno AS CustomerCardNo, sale.customertype AS CustomerType,
       entry.CustomerType AS registered_type, sale.customertype = entry.CustomerType AS agrees
FROM invoices AS sale
ASOF LEFT JOIN card_types AS entry
    ON entry.CustomerCardNo = sale.customercardno AND sale.createdtime >= entry.ChangedTime
