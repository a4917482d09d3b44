SELECT word, count(*) AS "count", count(DISTINCT ItemCode) AS item_count
FROM (SELECT ItemCode, unnest(string_split(ItemDescription, ' ')) AS word FROM archive_lines)
GROUP BY word
