WITH placed AS (
    SELECT size_bytes,
        regexp_extract(object_path, '(?s)^(.*?/pq/[a-z]+/[0-9]{4}/[0-9]{2})/(.*)$', ['folder', 'name']) AS path,
        CASE WHEN regexp_full_match(path['name'], '[^._/][^/]*\.parquet') THEN size_bytes END AS data_size
    FROM lake_objects
)
SELECT path.folder AS folder, count(data_size) AS data_files, sum(data_size)::BIGINT AS data_bytes,
    ceil(data_bytes / 134217728)::BIGINT AS needed_files,
    coalesce(sum(size_bytes) FILTER (starts_with(path.name, '_temporary/')), 0)::BIGINT AS leftover_bytes
FROM placed
GROUP BY path.folder
HAVING bool_or(path.name = '_SUCCESS') AND min(data_size) > 0 AND data_files > needed_files
