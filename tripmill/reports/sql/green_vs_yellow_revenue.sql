SELECT revenue_zone, revenue_month, green_count, yellow_count,
    green::DOUBLE AS green_revenue, yellow::DOUBLE AS yellow_revenue, (yellow - green)::DOUBLE AS revenue_gap
FROM (
    SELECT pulocationid AS revenue_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
        count(*) FILTER (service_type = 'green') AS green_count,
        count(*) FILTER (service_type = 'yellow') AS yellow_count,
        sum(total_amount::DECIMAL(18, 2)) FILTER (service_type = 'green') AS green,
        sum(total_amount::DECIMAL(18, 2)) FILTER (service_type = 'yellow') AS yellow
    FROM trips
    GROUP BY ALL
)
