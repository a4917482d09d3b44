SELECT StoreID, CreatedTime // 3600000 * 3600000 AS hour_start, count(*) AS invoice_count,
       coalesce(sum(TotalAmount), 0) AS revenue
FROM topic_invoices
WHERE CreatedTime >= epoch_ms(TIMESTAMP '2000-01-01') AND CreatedTime < epoch_ms(TIMESTAMP '2100-01-01')
GROUP BY ALL
