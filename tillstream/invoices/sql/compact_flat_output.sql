SELECT CASE WHEN CreatedTime >= epoch_ms(TIMESTAMP '2000-01-01') AND CreatedTime < epoch_ms(TIMESTAMP '2100-01-01')
            THEN epoch_ms(CreatedTime)::DATE END AS sale_day,
       count(*) AS line_count, sum(TotalValue) AS revenue, ceil(count(*) / 2000000)::BIGINT AS file_count
FROM archive_lines
GROUP BY sale_day
