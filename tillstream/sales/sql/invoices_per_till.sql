SELECT storeid AS StoreID, posid AS PosID, count(*) AS "count" FROM invoices GROUP BY ALL
