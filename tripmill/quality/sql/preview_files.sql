SELECT file_id, (record_index + 1)::INT AS record_no, line_id, line_text FROM records WHERE record_index < 20
