WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY ItemCode) AS holders, count(DISTINCT InvoiceNumber) OVER () AS baskets
    FROM basket_items
)
SELECT a.ItemCode AS item_a, b.ItemCode AS item_b, count(*) AS basket_count,
       count(*) / a.holders AS confidence_ab, count(*) / b.holders AS confidence_ba,
       count(*) * a.baskets / (a.holders * b.holders) AS lift
FROM contents AS a JOIN contents AS b ON a.InvoiceNumber = b.InvoiceNumber AND a.ItemCode < b.ItemCode
GROUP BY a.ItemCode, b.ItemCode, a.holders, b.holders, a.baskets
HAVING count(*) >= 3
