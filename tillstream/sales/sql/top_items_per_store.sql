WITH sold AS (
    SELECT StoreID, ItemCode, coalesce(sum(ItemQty), 0)::BIGINT AS units, coalesce(sum(TotalValue), 0) AS revenue
    FROM archive_lines
    WHERE StoreID IS NOT NULL AND ItemCode IS NOT NULL
    GROUP BY ALL
)
SELECT StoreID, row_number() OVER (PARTITION BY StoreID ORDER BY units DESC, sold.ItemCode)::INTEGER AS place,
       sold.ItemCode, itemdescription AS ItemDescription, units, revenue
FROM sold LEFT JOIN products ON products.itemcode = sold.ItemCode
QUALIFY place <= 10
