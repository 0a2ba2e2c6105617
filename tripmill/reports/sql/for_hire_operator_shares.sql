SELECT pickup_month, hvfhs_license_num, count(*) AS ride_count, count(*) FILTER (sr_flag = 1) AS shared_rides,
    count(DISTINCT nullif(translate(base, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''))
        AS active_bases,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS market_share
FROM (
    SELECT *, date_trunc('month', pickup_datetime)::TIMESTAMP AS pickup_month, trim(dispatching_base_num, ' ') AS base
    FROM for_hire_trips
)
GROUP BY pickup_month, hvfhs_license_num
