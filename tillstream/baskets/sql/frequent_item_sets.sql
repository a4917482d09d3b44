WITH RECURSIVE contents AS (
    SELECT *, count(DISTINCT InvoiceNumber) OVER () AS baskets FROM basket_items
), occurrences (InvoiceNumber, item_codes, baskets) AS (
    SELECT InvoiceNumber, [ItemCode], baskets
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY ItemCode) >= greatest(baskets / 500, 3)
    UNION ALL
    SELECT InvoiceNumber, list_append(item_codes, ItemCode), contents.baskets
    FROM occurrences JOIN contents USING (InvoiceNumber)
    WHERE ItemCode > item_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY item_codes, ItemCode) >= greatest(contents.baskets / 500, 3)
)
SELECT item_codes, len(item_codes)::INTEGER AS set_size, count(*) AS basket_count, count(*) / baskets AS support
FROM occurrences
GROUP BY item_codes, baskets
