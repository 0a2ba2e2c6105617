SELECT
    CASE grouping(revenue_month, borough, service_type)
        WHEN 0 THEN 'service' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total'
    END AS level,
    revenue_month, borough, service_type, count(*) AS trip_count,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue, sum(tip_amount::DECIMAL(18, 2))::DOUBLE AS tips
FROM (SELECT *, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month FROM trips)
LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ROLLUP (revenue_month, borough, service_type)
