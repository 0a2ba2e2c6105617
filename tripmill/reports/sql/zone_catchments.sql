WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS weight FROM rides WHERE pulocationid <> dolocationid GROUP BY ALL
),
links AS (
    SELECT pulocationid AS locationid, first(dolocationid ORDER BY weight DESC, dolocationid) AS main_destination
    FROM flows
    GROUP BY ALL
),
neighbours AS (
    SELECT locationid AS near, main_destination AS far FROM links
    UNION
    SELECT main_destination, locationid FROM links
),
reach AS (
    SELECT DISTINCT locationid, locationid AS reached
    FROM (SELECT unnest([pulocationid, dolocationid]) AS locationid FROM flows)
    UNION
    SELECT locationid, far FROM reach JOIN neighbours ON near = reached
)
SELECT locationid, main_destination, min(reached) AS catchment_id, count(*) AS catchment_size
FROM reach LEFT JOIN links USING (locationid)
GROUP BY ALL
