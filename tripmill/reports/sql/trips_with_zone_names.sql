SELECT service_type, pickup_datetime, pulocationid, dolocationid, total_amount,
    pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
    dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone,
    pickup.locationid IS NOT NULL AND dropoff.locationid IS NOT NULL AS both_known
FROM trips
LEFT JOIN taxi_zones AS pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones AS dropoff ON dropoff.locationid = dolocationid
