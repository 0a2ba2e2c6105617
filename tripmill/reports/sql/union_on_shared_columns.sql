SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, file_year, file_month, service_type
FROM rides
