SELECT borough, isodow(pickup_datetime)::INT AS iso_weekday, hour(pickup_datetime)::INT AS pickup_hour,
    count(*) AS trip_count,
    median(CASE WHEN trip_distance > 0 AND dropoff_datetime > pickup_datetime
        THEN trip_distance * 3600 / date_diff('second', pickup_datetime, dropoff_datetime)
    END) AS median_mph
FROM trips LEFT JOIN taxi_zones ON locationid = pulocationid
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
