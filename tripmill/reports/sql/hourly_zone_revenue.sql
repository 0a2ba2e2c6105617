SELECT service_type, pulocationid AS revenue_zone, date_trunc('hour', pickup_datetime) AS revenue_hour,
    count(*) AS trip_count, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM trips
GROUP BY ALL
