SELECT revenue_zone, pickup_date, earned::DOUBLE AS day_revenue,
    (sum(earned) OVER (
        PARTITION BY revenue_zone ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ))::DOUBLE AS week_revenue,
    (sum(earned) OVER (PARTITION BY revenue_zone, date_trunc('month', pickup_date) ORDER BY pickup_date))::DOUBLE
        AS month_to_date
FROM (
    SELECT pulocationid AS revenue_zone, pickup_datetime::DATE AS pickup_date,
        coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS earned
    FROM trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
