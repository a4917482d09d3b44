SELECT * FROM archive_lines
