WITH purchases AS (
    SELECT DISTINCT customercardno AS card, sale_day, item.itemcode AS code
    FROM (SELECT *, unnest(invoicelineitems) AS item FROM dated_invoices)
    WHERE customercardno NOT IN ('', '0000000000') AND item.itemcode IS NOT NULL
), threshold AS (
    SELECT greatest(count(DISTINCT card) / 100, 5) AS members FROM purchases
), twos AS (
    SELECT card, a.code AS first_item, b.code AS second_item, min(b.sale_day) AS done_on
    FROM purchases AS a JOIN purchases AS b USING (card)
    WHERE a.sale_day < b.sale_day
    GROUP BY card, a.code, b.code
    QUALIFY count(*) OVER (PARTITION BY a.code, b.code) >= (SELECT members FROM threshold)
)
SELECT first_item, second_item, NULL AS third_item, count(*) AS member_count FROM twos GROUP BY 1, 2
UNION ALL
SELECT first_item, second_item, code, count(DISTINCT card)
FROM twos JOIN purchases USING (card)
WHERE sale_day > done_on
GROUP BY ALL
HAVING count(DISTINCT card) >= (SELECT members FROM threshold)
