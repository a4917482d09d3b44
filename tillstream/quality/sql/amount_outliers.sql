SELECT *, median(abs(TotalAmount - median_amount)) OVER (PARTITION BY StoreID) AS median_deviation
FROM (
    SELECT invoicenumber AS InvoiceNumber, storeid AS StoreID, totalamount AS TotalAmount,
           median(totalamount) OVER (PARTITION BY storeid) AS median_amount
    FROM invoices
    WHERE storeid IS NOT NULL AND isfinite(totalamount)
)
QUALIFY median_deviation > 0 AND abs(TotalAmount - median_amount) > 10 * median_deviation
