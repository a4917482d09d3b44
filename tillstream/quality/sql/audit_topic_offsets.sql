SELECT partition_no, count(*) AS record_count, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, count(*) FILTER (step > 1) AS gap_count,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (reverses) AS time_reversals,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, record_offset - lag(record_offset) OVER in_order AS step,
           record_time < lag(record_time) OVER in_order AS reverses
    FROM invoice_topic
    WINDOW in_order AS (PARTITION BY partition_no ORDER BY record_offset)
)
GROUP BY partition_no
