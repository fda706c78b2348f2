SELECT * FROM staged_lines
