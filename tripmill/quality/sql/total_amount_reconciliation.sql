SELECT service_type, file_year, file_month, vendorid, count(*) AS trip_count,
    count(*) FILTER (gap IS NULL) AS no_total, count(*) FILTER (gap = 0) AS balanced,
    count(*) FILTER (gap > 0) AS total_too_high, count(*) FILTER (gap < 0) AS total_too_low,
    coalesce(sum(gap) * 100, 0)::BIGINT AS net_gap_cents
FROM (
    SELECT *,
        total_amount::DECIMAL(18, 2) - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, ehail_fee]::DECIMAL(18, 2)[]) AS gap
    FROM trips
)
GROUP BY ALL
