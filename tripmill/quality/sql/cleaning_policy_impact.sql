SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
    count(*) AS raw_trips,
    count(*) FILTER (passenger_count IS DISTINCT FROM 0) AS dropped_trips,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS raw_revenue,
    (sum(total_amount::DECIMAL(18, 2)) FILTER (passenger_count IS DISTINCT FROM 0))::DOUBLE AS dropped_revenue,
    avg(passenger_count) AS raw_avg_passengers,
    avg(nullif(passenger_count, 0)) AS dropped_avg_passengers,
    avg(coalesce(passenger_count, 0)) AS filled_avg_passengers
FROM trips
GROUP BY ALL
