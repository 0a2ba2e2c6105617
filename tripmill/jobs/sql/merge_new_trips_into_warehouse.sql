SELECT service_type, file_year, file_month, count(*) AS rows_offered,
    count(*) FILTER (delivery_rank > 1) AS already_stored,
    count(*) FILTER (copy_no = 1) AS rows_inserted,
    count(*) FILTER (delivery_rank = 1 AND copy_no > 1) AS repeats_dropped
FROM (
    SELECT *, rank() OVER same_trip AS delivery_rank, row_number() OVER same_trip AS copy_no
    FROM trips
    WINDOW same_trip AS (
        PARTITION BY service_type, vendorid, pickup_datetime, dropoff_datetime, store_and_fwd_flag, ratecodeid,
            pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
            tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge
        ORDER BY file_year, file_month
    )
)
GROUP BY ALL
