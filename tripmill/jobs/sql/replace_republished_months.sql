SELECT months.*, count(line_id) AS row_count, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM (
    SELECT service_type, file_year, file_month, count(*) AS version_count,
        count(*) FILTER (NOT sound OR record_count = 0) AS rejected_count,
        last(file_id ORDER BY published_at, file_id) FILTER (sound AND record_count > 0) AS kept_file_id
    FROM checked_files
    GROUP BY ALL
) AS months
LEFT JOIN typed_records ON file_id = kept_file_id
GROUP BY ALL
