SELECT service_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, total_amount, copies, deliveries,
    (total_amount::DECIMAL(18, 2) * (copies - 1))::DOUBLE AS excess_revenue
FROM (
    SELECT * EXCLUDE (file_year, file_month, ehail_fee, trip_type),
        count(*) AS copies, count(DISTINCT (file_year, file_month)) AS deliveries
    FROM trips
    GROUP BY ALL
)
WHERE copies > 1
