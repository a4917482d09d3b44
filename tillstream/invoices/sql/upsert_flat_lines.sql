SELECT * EXCLUDE (origin), origin.item_no::INTEGER AS item_no
FROM payload_lines
SEMI JOIN current_topic_invoices ON partition_no = origin.partition_no AND record_offset = origin.record_offset
