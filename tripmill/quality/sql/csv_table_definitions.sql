SELECT file_id,
    'CREATE TABLE "file_' || file_id || '" (' || string_agg(
        '"' || replace(IF(is_usable, column_name, spare_name), '"', '""') || '" '
            || CASE inferred_type WHEN 'double' THEN 'DOUBLE PRECISION' WHEN 'string' THEN 'TEXT'
                ELSE upper(inferred_type) END,
        ', ' ORDER BY column_no
    ) || ')' AS "statement"
FROM (
    SELECT *, [name FOR name IN [numbered || repeat('_', n) FOR n IN range(len(taken) + 1)]
        IF NOT list_contains(taken, lower(name))][1] AS spare_name
    FROM (
        SELECT *, list(lower(column_name)) OVER (PARTITION BY file_id) AS taken,
            column_name <> '' AND column_no = min(column_no) OVER (PARTITION BY file_id, lower(column_name)) AS is_usable,
            IF(column_name = '', 'column', column_name) || '_' || column_no AS numbered
        FROM inferred_columns
    )
)
GROUP BY file_id
