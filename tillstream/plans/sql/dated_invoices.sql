-- The archived invoices from the years 2000 to 2099, with their UTC day.
SELECT *, epoch_ms(createdtime)::DATE AS sale_day
FROM invoices
WHERE createdtime >= epoch_ms(TIMESTAMP '2000-01-01') AND createdtime < epoch_ms(TIMESTAMP '2100-01-01')
