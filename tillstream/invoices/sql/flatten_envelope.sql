SELECT * EXCLUDE (origin) FROM payload_lines WHERE origin.route = 'topic'
