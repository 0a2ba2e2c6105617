SELECT service_type, revenue_month,
    (row_number() OVER (PARTITION BY service_type, revenue_month ORDER BY earned DESC, revenue_zone))::INT
        AS zone_rank,
    revenue_zone, zone_name, earned::DOUBLE AS revenue, trip_count
FROM (
    SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
        pulocationid AS revenue_zone, sum(total_amount::DECIMAL(18, 2)) AS earned, count(*) AS trip_count
    FROM trips
    WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN taxi_zones ON locationid = revenue_zone
QUALIFY zone_rank <= 10
