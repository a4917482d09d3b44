SELECT sent_day, row_number() OVER (PARTITION BY sent_day ORDER BY count(*) DESC, word)::INTEGER AS place,
       word, count(*) AS "count"
FROM (
    SELECT epoch_ms(epoch_ms(sent_at))::DATE AS sent_day, unnest(string_split(line_text, ' ')) AS word
    FROM text_lines
    WHERE sent_at IS NOT NULL
)
WHERE word <> ''
GROUP BY sent_day, word
QUALIFY place <= 20
