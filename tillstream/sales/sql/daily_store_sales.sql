SELECT *, sum(revenue) OVER (
    PARTITION BY StoreID ORDER BY sale_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
) AS revenue_7d
FROM (
    SELECT storeid AS StoreID, sale_day, count(*) AS invoice_count, count(DISTINCT customercardno) AS card_count,
           coalesce(sum(totalamount), 0) AS revenue
    FROM dated_invoices
    GROUP BY ALL
)
