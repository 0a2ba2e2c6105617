SELECT dispatching_base_num, pulocationid, pickup_datetime::DATE AS pickup_date,
    CASE WHEN regexp_full_match(dispatching_base_num, ' *[Qq][0-9]{1,9} *')
        THEN regexp_extract(dispatching_base_num, '[0-9]+')::INT
    END AS base_number
FROM for_hire_trips
