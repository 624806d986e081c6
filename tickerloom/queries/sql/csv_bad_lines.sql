SELECT file_id, line_no, uri, reason, line FROM csv_data_lines WHERE reason IS NOT NULL
