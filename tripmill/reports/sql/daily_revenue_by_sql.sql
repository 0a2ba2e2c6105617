SELECT pickup_datetime::DATE AS pickup_date, service_type, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue, avg(trip_distance) AS avg_trip_distance
FROM trips
GROUP BY ALL
