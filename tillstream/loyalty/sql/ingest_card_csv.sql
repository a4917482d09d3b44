SELECT * REPLACE (string_split(file_name, '/')[-1] AS file_name) FROM card_rows
