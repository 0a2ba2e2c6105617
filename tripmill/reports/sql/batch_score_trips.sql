SELECT service_type, pickup_datetime, pulocationid, dolocationid, trip_distance,
    3 + trip_distance * CASE hour(pickup_datetime) BETWEEN 7 AND 19 WHEN true THEN 5 WHEN false THEN 3.5 END
        AS predicted_minutes
FROM trips
