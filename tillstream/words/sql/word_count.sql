SELECT word, count(*) AS "count"
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
GROUP BY word
