WITH timed AS (
    SELECT *, epoch_ms(record_time) AS sent
    FROM topic_invoices
    WHERE CreatedTime >= epoch_ms(TIMESTAMP '2000-01-01') AND CreatedTime < epoch_ms(TIMESTAMP '2100-01-01')
), lags AS (
    SELECT 'delivery' AS measure, StoreID, sent - CreatedTime AS ms FROM timed
    UNION ALL
    SELECT 'resend', StoreID, sent - first(sent) OVER copies
    FROM timed
    WHERE InvoiceNumber IS NOT NULL
    WINDOW copies AS (
        PARTITION BY InvoiceNumber, CreatedTime, TotalAmount ORDER BY record_time, partition_no, record_offset
    )
    QUALIFY row_number() OVER copies > 1
), sorted AS (
    SELECT measure, if(grouping(StoreID) = 1, 'all', 'store') AS "level", StoreID,
           count(*) AS n, list(ms ORDER BY ms) AS ms
    FROM lags
    GROUP BY GROUPING SETS ((measure, StoreID), (measure))
)
SELECT measure, "level", StoreID, n AS record_count, ms[1] AS min_ms, ms[(n + 1) // 2] AS p50_ms,
       ms[(9 * n + 9) // 10] AS p90_ms, ms[(99 * n + 99) // 100] AS p99_ms, ms[(999 * n + 999) // 1000] AS p999_ms,
       ms[n] AS max_ms
FROM sorted
