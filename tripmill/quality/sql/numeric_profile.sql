SELECT service_type, column_name, count(number) AS "count", favg(number) AS mean, stddev_samp(number) AS std,
    min(number) AS "min", quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75, max(number) AS "max"
FROM (
    SELECT service_type, COLUMNS(* EXCLUDE (
        service_type, pickup_datetime, dropoff_datetime, store_and_fwd_flag, file_year, file_month
    ))::DOUBLE
    FROM trips
) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (service_type))))
WHERE service_type = 'green' OR column_name NOT IN ('ehail_fee', 'trip_type')
GROUP BY ALL
