WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count, count(*) FILTER (seconds > 0) AS timed_count,
        median(seconds::DOUBLE) FILTER (seconds > 0) AS median_seconds
    FROM rides
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT there.pulocationid, there.dolocationid, there.trip_count, coalesce(back.trip_count, 0) AS return_count,
    there.timed_count, there.median_seconds
FROM routes AS there
LEFT JOIN routes AS back ON back.pulocationid = there.dolocationid AND back.dolocationid = there.pulocationid
