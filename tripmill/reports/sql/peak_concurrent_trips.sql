WITH steps AS (
    SELECT service_type, unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM rides
    WHERE seconds > 0
),
loads AS (
    SELECT *, sum(step) OVER (PARTITION BY service_type ORDER BY instant) AS under_way FROM steps
)
SELECT service_type, instant::DATE AS pickup_date, count(*) AS trips_started, max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM loads
WHERE step = 1
GROUP BY ALL
