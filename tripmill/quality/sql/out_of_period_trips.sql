SELECT service_type, file_year, file_month,
    date_diff('month', date_trunc('month', pickup_datetime), make_date(file_year, file_month, 1))::INT AS months_late,
    count(*) AS trip_count, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM trips
GROUP BY ALL
