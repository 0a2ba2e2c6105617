SELECT service_type, revenue_month, payment_type, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY service_type, revenue_month) AS trip_share,
    count(*) FILTER (tip_amount > 0) AS tipped_count,
    (sum(tip_amount::DECIMAL(18, 2)) FILTER (fare_amount > 0))::DOUBLE
        / (sum(fare_amount::DECIMAL(18, 2)) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL))::DOUBLE AS tip_rate
FROM (SELECT *, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month FROM trips)
GROUP BY service_type, revenue_month, payment_type
