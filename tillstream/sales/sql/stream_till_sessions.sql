WITH moments AS (
    SELECT storeid, posid, createdtime, count(*) AS sales, sum(totalamount) AS amount,
           createdtime - lag(createdtime) OVER (PARTITION BY storeid, posid ORDER BY createdtime) AS idle
    FROM dated_invoices
    WHERE storeid IS NOT NULL AND posid IS NOT NULL
    GROUP BY storeid, posid, createdtime
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800000) OVER (PARTITION BY storeid, posid ORDER BY createdtime) AS spell
    FROM moments
)
SELECT storeid AS StoreID, posid AS PosID, min(createdtime) AS first_time, max(createdtime) AS last_time,
       sum(sales)::BIGINT AS invoice_count, coalesce(sum(amount), 0) AS revenue
FROM numbered
GROUP BY storeid, posid, spell
