SELECT borough, date_trunc('month', pickup_datetime)::TIMESTAMP AS pickup_month, count(*) AS trip_count,
    avg((service_type = 'yellow')::INT) AS yellow_share,
    avg((service_type = 'green')::INT) AS green_share,
    avg((service_type = 'fhvhv')::INT) AS for_hire_share
FROM rides LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL
