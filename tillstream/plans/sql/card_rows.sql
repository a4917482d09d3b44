-- The five text fields of each CSV line that is neither a header nor blank.
SELECT file_name, fields[1] AS CustomerCardNo, fields[2] AS CustomerType, fields[3] AS ChangedTime,
       fields[4] AS HolderName, fields[5] AS City
FROM (
    SELECT file_name, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:\\.|[^"\\])*"|[^,]*),', 1)
    ] AS fields
    FROM card_files
    WHERE line_no <> 1 AND regexp_matches(line_text, '\S')
)
