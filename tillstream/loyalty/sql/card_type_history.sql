SELECT CustomerCardNo, CustomerType, ChangedTime AS valid_from,
       lead(ChangedTime) OVER (PARTITION BY CustomerCardNo ORDER BY ChangedTime) AS valid_to
FROM (
    SELECT * FROM card_types
    QUALIFY CustomerType IS DISTINCT FROM lag(CustomerType) OVER (PARTITION BY CustomerCardNo ORDER BY ChangedTime)
)
