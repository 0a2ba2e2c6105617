SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count) FROM yellow_trips
