-- The register entries that have a card and a usable time.
SELECT CustomerCardNo, CustomerType, TRY_CAST(ChangedTime AS BIGINT) AS ChangedTime, HolderName, City
FROM card_rows
WHERE CustomerCardNo IS NOT NULL AND regexp_full_match(card_rows.ChangedTime, '[0-9]{1,18}')
