WITH members AS (
    SELECT customercardno AS CustomerCardNo, max(sale_day) AS last_day, count(DISTINCT sale_day) AS visit_days,
           round(coalesce(sum(totalamount) FILTER (isfinite(totalamount)), 0), 2) AS spend
    FROM dated_invoices
    WHERE customercardno NOT IN ('', '0000000000')
    GROUP BY customercardno
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM members
