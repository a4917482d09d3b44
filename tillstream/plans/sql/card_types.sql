-- The type of each card at each moment that has one.
SELECT CustomerCardNo, ChangedTime, max(CustomerType) AS CustomerType
FROM card_entries
WHERE CustomerType IS NOT NULL
GROUP BY ALL
