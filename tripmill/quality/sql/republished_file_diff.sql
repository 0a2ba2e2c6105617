WITH pairs AS (
    SELECT file_id,
        lag(file_id) OVER (PARTITION BY service_type, file_year, file_month ORDER BY published_at, file_id)
            AS previous_file_id
    FROM source_files
    QUALIFY previous_file_id IS NOT NULL
),
texts AS (
    SELECT file_id AS held_by, line_text, count(*) AS copies FROM records GROUP BY ALL
)
SELECT file_id, line_text, previous_file_id,
    coalesce(earlier.copies, 0) AS copies_before, coalesce(later.copies, 0) AS copies_after
FROM (SELECT * FROM pairs JOIN texts ON held_by = previous_file_id) AS earlier
FULL JOIN (SELECT * FROM pairs JOIN texts ON held_by = file_id) AS later USING (file_id, previous_file_id, line_text)
WHERE earlier.copies IS DISTINCT FROM later.copies
