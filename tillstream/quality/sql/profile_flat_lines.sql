WITH frequencies AS (
    SELECT column_name, cell, count(*) AS lines
    FROM (SELECT COLUMNS(*)::VARCHAR FROM archive_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(lines)::BIGINT AS row_count,
       coalesce(sum(lines) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, coalesce(max(lines) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY column_name
