WITH priced AS (
    SELECT *, fare_amount::DECIMAL(18, 2) AS fare FROM trips WHERE fare_amount > 0
),
quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare ORDER BY fare)[(count(*) + 3) // 4] AS q1, list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS q3
    FROM priced
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 5
)
SELECT service_type, pickup_datetime, pulocationid, dolocationid, fare_amount,
    q1::DOUBLE AS q1_fare, q3::DOUBLE AS q3_fare
FROM priced JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare > q3 + 3 * (q3 - q1) OR fare < q1 - 3 * (q3 - q1)
