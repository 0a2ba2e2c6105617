SELECT service_type, file_year, file_month, published_at,
    max(started_at) FILTER (outcome = 'ok') AS last_ok_started_at,
    CASE bool_or(started_at >= published_at) FILTER (outcome = 'ok')
        WHEN true THEN 'current' WHEN false THEN 'stale' ELSE 'never_loaded'
    END AS status,
    (SELECT count(*) FROM records WHERE records.file_id = files.file_id) AS record_count,
    count(*) FILTER (outcome = 'failed') AS failed_loads,
    count(load_id) FILTER (outcome IS NULL) AS stopped_loads
FROM files LEFT JOIN load_ledger USING (source_url)
WHERE is_current
GROUP BY file_id, service_type, file_year, file_month, published_at
