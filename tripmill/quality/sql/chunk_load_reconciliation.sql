WITH chunks AS (
    SELECT * FROM chunk_commits WHERE committed_at IS NOT NULL
),
covers AS (
    SELECT chunk_id, line_id
    FROM chunks JOIN records ON records.file_id = chunks.file_id AND line_id BETWEEN first_line_id AND last_line_id
),
findings AS (
    SELECT file_id, count(chunk_id) AS loads FROM records LEFT JOIN covers USING (line_id) GROUP BY file_id, line_id
    UNION ALL BY NAME
    SELECT file_id, rows_written, rows_written IS DISTINCT FROM count(line_id) AS wrong
    FROM chunks LEFT JOIN covers USING (chunk_id)
    GROUP BY file_id, chunk_id, rows_written
)
SELECT file_id, count(loads) AS record_count, count(*) FILTER (loads = 0) AS never_loaded,
    count(*) FILTER (loads = 1) AS loaded_once, count(*) FILTER (loads > 1) AS loaded_again,
    coalesce(sum(rows_written), 0)::BIGINT AS rows_claimed, count(*) FILTER (wrong) AS wrong_chunks
FROM source_files LEFT JOIN findings USING (file_id)
GROUP BY file_id
