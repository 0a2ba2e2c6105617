SELECT *,
    CASE sign(bytes_received - content_length)
        WHEN 0 THEN 'complete' WHEN -1 THEN 'short' WHEN 1 THEN 'long' ELSE 'unknown'
    END AS verdict
FROM (
    SELECT DISTINCT attempt_id, content_length,
        CASE WHEN list_count(block_sizes) = len(block_sizes) THEN coalesce(list_sum(block_sizes), 0)::BIGINT END
            AS bytes_received
    FROM fetch_log
)
