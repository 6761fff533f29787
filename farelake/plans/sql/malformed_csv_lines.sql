SELECT file_name, line_no, reason, bad_column, line_text
FROM parsed_csv_lines
WHERE reason IS NOT NULL
