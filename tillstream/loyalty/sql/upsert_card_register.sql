SELECT * FROM card_entries
QUALIFY row_number() OVER (
    PARTITION BY CustomerCardNo
    ORDER BY ChangedTime DESC, CustomerType DESC NULLS LAST, HolderName DESC NULLS LAST, City DESC NULLS LAST
) = 1
