WITH placed AS (
    SELECT size_bytes,
        regexp_extract(object_path, '(?s)^(.*?/pq/[a-z]+/[0-9]{4}/[0-9]{2})/(.*)$', ['folder', 'name']) AS path
    FROM lake_objects
),
folders AS (
    SELECT path.folder AS folder,
        coalesce(list(size_bytes) FILTER (regexp_full_match(path.name, '[^._/][^/]*\.parquet')), []) AS sizes,
        bool_or(path.name = '_SUCCESS') AS has_marker,
        count(*) FILTER (starts_with(path.name, '_temporary/')) AS leftovers
    FROM placed
    WHERE path.folder <> ''
    GROUP BY ALL
)
SELECT folder, len(sizes) AS data_files, coalesce(list_sum(sizes), 0)::BIGINT AS data_bytes, has_marker, leftovers,
    CASE
        WHEN NOT has_marker THEN 'unfinished'
        WHEN len(sizes) = 0 THEN 'empty'
        WHEN list_contains(sizes, 0) THEN 'broken'
        ELSE 'complete'
    END AS status
FROM folders
