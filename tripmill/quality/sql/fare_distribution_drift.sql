WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY service_type, column_name ORDER BY file_year, file_month) AS delivery_no
    FROM (SELECT service_type, file_year, file_month, fare_amount, trip_distance FROM trips)
    UNPIVOT (number FOR column_name IN (fare_amount, trip_distance))
),
compared AS (
    SELECT *, 1 AS own FROM numbered
    UNION ALL
    SELECT * REPLACE (delivery_no + 1 AS delivery_no), 0 FROM numbered
),
gaps AS (
    SELECT *,
        sum(own) OVER up_to / nullif(sum(own) OVER pair, 0)
            - sum(1 - own) OVER up_to / nullif(sum(1 - own) OVER pair, 0) AS gap
    FROM compared
    WINDOW pair AS (PARTITION BY service_type, column_name, delivery_no),
        up_to AS (PARTITION BY service_type, column_name, delivery_no ORDER BY number)
)
SELECT service_type, max(file_year) FILTER (own = 1) AS file_year, max(file_month) FILTER (own = 1) AS file_month,
    column_name, sum(own)::BIGINT AS value_count, max(abs(gap)) AS drift
FROM gaps
GROUP BY service_type, column_name, delivery_no
HAVING sum(own) > 0
