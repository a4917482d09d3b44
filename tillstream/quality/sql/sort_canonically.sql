SELECT row_number() OVER () AS "position", *
FROM (SELECT * EXCLUDE (is_left) FROM archive_and_ledger WHERE NOT is_left ORDER BY ALL NULLS FIRST)
