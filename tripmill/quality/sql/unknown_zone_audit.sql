SELECT service_type, trip_end, locationid, count(*) AS trip_count,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, unnest(['pickup', 'dropoff']) AS trip_end, unnest([pulocationid, dolocationid]) AS locationid FROM rides
)
WHERE locationid IS NULL OR locationid NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY ALL
