SELECT file_path, line_no, entity, reason, line_text FROM csv_records WHERE reason IS NOT NULL
