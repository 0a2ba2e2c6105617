WITH RECURSIVE flows AS MATERIALIZED (
    SELECT pulocationid, dolocationid, count(*) AS weight
    FROM rides
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
),
traffic AS MATERIALIZED (
    SELECT locationid, sum(leaving)::BIGINT AS pickups, sum(arriving)::BIGINT AS dropoffs, count(*) OVER () AS zones
    FROM (
        SELECT unnest([pulocationid, dolocationid]) AS locationid, unnest([weight, 0]) AS leaving,
            unnest([0, weight]) AS arriving
        FROM flows
    )
    GROUP BY locationid
),
scores AS (
    SELECT 0 AS iteration, *, 1 / zones AS score FROM traffic
    UNION ALL
    SELECT iteration + 1, locationid, pickups, dropoffs, zones,
        0.85 * coalesce(received, 0) + (0.15 + 0.85 * sum(if(pickups = 0, score, 0)) OVER ()) / zones
    FROM scores
    LEFT JOIN (
        SELECT dolocationid, sum(score * weight / pickups) AS received
        FROM scores JOIN flows ON pulocationid = locationid
        GROUP BY dolocationid
    ) ON dolocationid = locationid
    WHERE iteration < 20
)
SELECT locationid, score, pickups, dropoffs FROM scores WHERE iteration = 20
