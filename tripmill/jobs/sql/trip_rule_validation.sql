SELECT service_type, file_year, file_month, count(*) AS row_count,
    count(*) FILTER (breaches[1]) AS missing_time, count(*) FILTER (breaches[2]) AS reversed_time,
    count(*) FILTER (breaches[3]) AS zero_passengers, count(*) FILTER (breaches[4]) AS no_distance,
    count(*) FILTER (breaches[5]) AS negative_total, count(*) FILTER (breaches[6]) AS unknown_zone,
    count(*) FILTER (list_contains(breaches, true)) AS rejected,
    count(*) FILTER (NOT list_contains(breaches, true)) AS accepted
FROM (
    SELECT trips.*,
        [pickup_datetime IS NULL OR dropoff_datetime IS NULL, dropoff_datetime < pickup_datetime, passenger_count = 0,
         trip_distance <= 0, total_amount < 0, pickup.locationid IS NULL OR dropoff.locationid IS NULL] AS breaches
    FROM trips
    LEFT JOIN taxi_zones AS pickup ON pickup.locationid = pulocationid
    LEFT JOIN taxi_zones AS dropoff ON dropoff.locationid = dolocationid
)
GROUP BY ALL
