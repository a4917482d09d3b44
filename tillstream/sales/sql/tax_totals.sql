SELECT ['store', 'month', NULL, 'all'][grouping(sale_month, storeid) + 1] AS "level", sale_month,
       storeid AS StoreID, count(*) AS invoice_count, coalesce(sum(totalamount), 0) AS TotalAmount,
       coalesce(sum(cgst), 0) AS CGST, coalesce(sum(sgst), 0) AS SGST, coalesce(sum(cess), 0) AS CESS
FROM (
    SELECT DISTINCT * EXCLUDE (deliveryaddress, invoicelineitems), date_trunc('month', sale_day)::DATE AS sale_month
    FROM dated_invoices
)
GROUP BY ROLLUP (sale_month, storeid)
