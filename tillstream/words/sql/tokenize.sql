SELECT line_id, unnest(string_split(line_text, ' ')) AS word FROM text_lines
