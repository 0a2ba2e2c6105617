WITH RECURSIVE routes AS MATERIALIZED (
    SELECT pulocationid, dolocationid, count(*) AS weight, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS cost
    FROM rides
    WHERE pulocationid <> dolocationid AND seconds > 0
    GROUP BY pulocationid, dolocationid
),
-- The cheapest walk of exactly so many legs. A path never has more legs than there are zones to leave.
walks AS (
    (
        SELECT pulocationid AS locationid, pulocationid AS origin_id, 0::BIGINT AS walked, 0 AS steps
        FROM routes
        GROUP BY pulocationid
        ORDER BY sum(weight) DESC, pulocationid
        LIMIT 1
    )
    UNION ALL
    SELECT dolocationid, origin_id, min(walked + cost), steps + 1
    FROM walks JOIN routes ON pulocationid = locationid
    WHERE steps < (SELECT count(DISTINCT pulocationid) FROM routes)
    GROUP BY dolocationid, origin_id, steps
)
SELECT locationid, origin_id, min(walked) AS total_seconds, first(steps ORDER BY walked, steps) AS legs
FROM walks
GROUP BY ALL
