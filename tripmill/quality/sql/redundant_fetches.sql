WITH RECURSIVE downloads AS (
    SELECT DISTINCT attempt_id, source_url, attempted_at FROM fetch_log WHERE http_status = 200
),
needed AS (
    SELECT source_url, min(attempted_at) AS needed_at, min((attempted_at, attempt_id))[2] AS served_by
    FROM downloads
    GROUP BY source_url
    UNION ALL
    SELECT source_url, min(attempted_at), min((attempted_at, attempt_id))[2]
    FROM needed JOIN downloads USING (source_url)
    WHERE attempted_at >= needed_at + INTERVAL 24 HOURS
    GROUP BY source_url
)
SELECT attempt_id, downloads.source_url, attempted_at, served_by <> attempt_id AS redundant, served_by
FROM downloads ASOF JOIN needed ON downloads.source_url = needed.source_url AND attempted_at >= needed_at
