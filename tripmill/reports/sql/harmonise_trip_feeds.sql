SELECT vendorid, pickup_datetime, dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid, dolocationid,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, payment_type, congestion_surcharge, service_type
FROM trips
