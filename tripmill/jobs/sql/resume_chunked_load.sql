SELECT line_id, file_id, record_index AS "index", line_text
FROM records
WHERE is_current AND NOT EXISTS (
    SELECT 1 FROM chunk_commits AS chunk
    WHERE chunk.file_id = records.file_id AND committed_at IS NOT NULL
        AND line_id BETWEEN first_line_id AND last_line_id
)
