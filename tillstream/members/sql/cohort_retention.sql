WITH activity AS (
    SELECT DISTINCT customercardno, date_trunc('week', sale_day)::DATE AS active_week
    FROM dated_invoices
    WHERE customercardno NOT IN ('', '0000000000')
), cohorts AS (
    SELECT customercardno, min(active_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(active_week)) AS cohort_size
    FROM activity
    GROUP BY customercardno
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_members,
       cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (customercardno)
GROUP BY cohort_week, weeks_later, cohort_size
