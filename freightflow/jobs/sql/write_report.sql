SELECT * FROM summary_lines
