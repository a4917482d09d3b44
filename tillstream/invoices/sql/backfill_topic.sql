SELECT * EXCLUDE (origin), epoch_ms(epoch_ms(origin.record_time))::DATE AS record_day
FROM payload_lines
WHERE origin.route = 'topic'
