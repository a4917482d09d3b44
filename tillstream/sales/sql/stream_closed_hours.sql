WITH sales AS (
    SELECT batch_no, CreatedTime, TotalAmount, CreatedTime // 3600000 * 3600000 AS hour_start
    FROM file_invoices JOIN file_batches USING (file_name)
    WHERE CreatedTime >= epoch_ms(TIMESTAMP '2000-01-01') AND CreatedTime < epoch_ms(TIMESTAMP '2100-01-01')
), horizons AS (
    SELECT batch_no,
           max(max(CreatedTime)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 7200000 AS at_start,
           max(max(CreatedTime)) OVER () - 7200000 AS at_end
    FROM sales
    GROUP BY batch_no
)
SELECT hour_start, count(*) AS invoice_count, coalesce(sum(TotalAmount), 0) AS revenue
FROM sales JOIN horizons USING (batch_no)
WHERE hour_start + 3600000 > coalesce(at_start, 0) AND hour_start + 3600000 <= at_end
GROUP BY hour_start
