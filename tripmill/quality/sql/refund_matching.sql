SELECT *, greatest(refund_count - charge_count, 0) AS unmatched_refunds
FROM (
    SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        abs(total_amount::DECIMAL(18, 2) * 100)::BIGINT AS amount_cents,
        count(*) FILTER (total_amount < 0) AS refund_count, count(*) FILTER (total_amount > 0) AS charge_count
    FROM trips
    GROUP BY ALL
)
WHERE refund_count > 0
