SELECT total_lines, complete_lines, clean_rows, rejected_rows FROM {log_file_audit}
