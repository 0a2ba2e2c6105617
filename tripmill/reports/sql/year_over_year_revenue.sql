SELECT service_type, revenue_zone, month_no, earlier::DOUBLE AS revenue_2020, later::DOUBLE AS revenue_2021,
    (later - earlier)::DOUBLE AS revenue_change,
    CASE WHEN earlier > 0 THEN (later - earlier)::DOUBLE / earlier::DOUBLE END AS growth
FROM (
    SELECT service_type, pulocationid AS revenue_zone, month(pickup_datetime)::INT AS month_no,
        coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (year(pickup_datetime) = 2020), 0) AS earlier,
        coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (year(pickup_datetime) = 2021), 0) AS later
    FROM trips
    WHERE year(pickup_datetime) IN (2020, 2021)
    GROUP BY ALL
)
