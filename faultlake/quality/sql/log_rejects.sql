SELECT file_id, raw_line, reason FROM $judged_lines WHERE reason IS NOT NULL
