WITH usual AS (
    SELECT item.itemcode AS ItemCode, sale_day, item.itemprice AS ItemPrice
    FROM (SELECT sale_day, unnest(invoicelineitems) AS item FROM dated_invoices)
    WHERE item.itemcode IS NOT NULL AND isfinite(item.itemprice)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item.itemcode, sale_day ORDER BY count(*) DESC, item.itemprice) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY ItemCode ORDER BY sale_day)
            - row_number() OVER (PARTITION BY ItemCode, ItemPrice ORDER BY sale_day) AS island
    FROM usual
)
SELECT ItemCode, min(sale_day) AS first_day, max(sale_day) AS last_day, ItemPrice, count(*) AS selling_days
FROM islands
GROUP BY ItemCode, ItemPrice, island
