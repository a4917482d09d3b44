SELECT item.itemcode AS ItemCode, (createdtime // 21600000 - steps_back) * 21600000 AS window_start,
       count(*) AS line_count, coalesce(sum(item.itemqty), 0)::BIGINT AS units
FROM (
    SELECT *, unnest(range(4)) AS steps_back
    FROM (SELECT createdtime, unnest(invoicelineitems) AS item FROM dated_invoices)
)
WHERE item.itemcode IS NOT NULL
GROUP BY ALL
