-- Id-list lines longer than three characters.
SELECT list_name, line_no, line FROM lookup_lines WHERE length(line) > 3
