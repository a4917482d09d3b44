SELECT CustomerCardNo, count(*) AS invoice_count, 0.2 * coalesce(sum(TotalAmount), 0) AS points
FROM current_topic_invoices
WHERE CustomerCardNo IS NOT NULL
GROUP BY CustomerCardNo
