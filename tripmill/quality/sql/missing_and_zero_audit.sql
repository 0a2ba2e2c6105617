SELECT service_type, file_year, file_month, column_name, count(*) AS row_count,
    count(*) FILTER (text IS NULL OR (is_numeric AND isnan(try_cast(text AS DOUBLE)))) AS missing_count,
    CASE WHEN is_numeric THEN count(*) FILTER (try_cast(text AS DOUBLE) = 0) END AS zero_count
FROM (
    SELECT *, column_name NOT IN ('pickup_datetime', 'dropoff_datetime', 'store_and_fwd_flag') AS is_numeric
    FROM (
        SELECT file_year, file_month, COLUMNS(* EXCLUDE (file_year, file_month, ehail_fee, trip_type))::VARCHAR
        FROM trips
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (service_type, file_year, file_month))))
)
GROUP BY service_type, file_year, file_month, column_name, is_numeric
