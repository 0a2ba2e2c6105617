SELECT source_url, count(*) AS call_count,
    count(*) FILTER (statuses[1] = 200) AS first_try,
    count(*) FILTER (statuses[1] <> 200 AND list_contains(statuses[2:4], 200)) AS after_retry,
    count(*) FILTER (len(statuses) >= 4 AND NOT list_contains(statuses[1:4], 200)) AS exhausted,
    count(*) FILTER (len(statuses) < 4 AND NOT list_contains(statuses, 200)) AS abandoned,
    count(*) FILTER (len(statuses) > 4) AS over_limit
FROM (
    SELECT first(source_url ORDER BY attempted_at, attempt_id) AS source_url,
        list(coalesce(http_status, 0) ORDER BY attempted_at, attempt_id) AS statuses
    FROM (SELECT DISTINCT * FROM fetch_log)
    GROUP BY call_id
)
GROUP BY ALL
