SELECT * EXCLUDE (is_left), count(*) FILTER (is_left) AS left_count, count(*) FILTER (NOT is_left) AS right_count
FROM archive_and_ledger
GROUP BY ALL
HAVING left_count <> right_count
