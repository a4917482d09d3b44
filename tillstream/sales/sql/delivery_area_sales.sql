SELECT State, City, PinCode, count(DISTINCT InvoiceNumber) AS invoice_count, count(*) AS line_count,
       coalesce(sum(ItemQty), 0)::BIGINT AS units, coalesce(sum(TotalValue), 0) AS revenue
FROM archive_lines
WHERE DeliveryType = 'HOME-DELIVERY'
GROUP BY ALL
