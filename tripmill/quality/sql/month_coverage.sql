SELECT service_type, file_year::INT AS file_year, file_month::INT AS file_month,
    coalesce(delivered, 0) AS row_count, coalesce(days, 0) AS days_covered,
    coalesce(delivered, 0) / lag(delivered) OVER (PARTITION BY service_type ORDER BY file_year, file_month)
        AS volume_ratio
FROM (
    SELECT *, unnest(range(1, 13)) AS file_month
    FROM (SELECT *, unnest([2020, 2021]) AS file_year FROM declared_columns)
)
LEFT JOIN (
    SELECT service_type, file_year, file_month, count(*) AS delivered,
        count(DISTINCT pickup_datetime::DATE)
            FILTER (year(pickup_datetime) = file_year AND month(pickup_datetime) = file_month) AS days
    FROM rides
    GROUP BY service_type, file_year, file_month
) USING (service_type, file_year, file_month)
