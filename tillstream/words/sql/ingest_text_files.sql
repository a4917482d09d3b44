SELECT line AS "value", len(string_split(line, ' ')) AS word_count
FROM (SELECT unnest(regexp_extract_all(text || chr(10), '([^\r\n]*)(\r\n|\r|\n)', 1)) AS line FROM documents)
