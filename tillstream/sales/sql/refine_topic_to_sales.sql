WITH newest AS (
    SELECT * FROM topic_invoices
    WHERE InvoiceNumber IS NOT NULL
      AND CreatedTime >= epoch_ms(TIMESTAMP '2000-01-01') AND CreatedTime < epoch_ms(TIMESTAMP '2100-01-01')
    QUALIFY row_number() OVER (
        PARTITION BY InvoiceNumber ORDER BY CreatedTime DESC, record_time DESC, partition_no DESC, record_offset DESC
    ) = 1
)
SELECT epoch_ms(CreatedTime)::DATE AS sale_day, StoreID, category, count(DISTINCT InvoiceNumber) AS invoice_count,
       count(*) AS line_count, coalesce(sum(item.ItemQty), 0)::BIGINT AS units,
       coalesce(sum(item.TotalValue), 0) AS revenue
FROM (SELECT InvoiceNumber, CreatedTime, StoreID, unnest(InvoiceLineItems) AS item FROM newest)
LEFT JOIN products ON products.itemcode = item.ItemCode
GROUP BY ALL
