SELECT service_type, count(*) AS "count" FROM trips GROUP BY ALL
