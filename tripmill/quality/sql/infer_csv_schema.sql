SELECT file_id, column_no, column_name, inferred_type, value_count, empty_count FROM inferred_columns
