SELECT line_id, file_id, reason,
    CASE WHEN reason = 'malformed_field' THEN malformed_name END AS column_name,
    CASE WHEN reason = 'malformed_field' THEN malformed_text END AS field_text,
    line_text
FROM typed_records
WHERE reason IS NOT NULL
