-- Views that the cross-check statements share.
WITH trips AS (
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
        'yellow' AS service_type
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime),
        'green' AS service_type
    FROM green_trips
),
rides AS (
    SELECT service_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, file_year, file_month,
        date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
    FROM (SELECT * FROM trips UNION ALL BY NAME SELECT *, 'fhvhv' AS service_type FROM for_hire_trips)
),
declared_columns AS (
    SELECT 'yellow' AS service_type, 'tpep_' AS time_prefix,
        ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
         'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount',
         'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
         'congestion_surcharge'] AS declared
    UNION ALL
    SELECT 'green', 'lpep_',
        ['vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag', 'ratecodeid',
         'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax',
         'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount', 'payment_type',
         'trip_type', 'congestion_surcharge']
    UNION ALL
    SELECT 'fhvhv', '',
        ['hvfhs_license_num', 'dispatching_base_num', 'pickup_datetime', 'dropoff_datetime', 'pulocationid',
         'dolocationid', 'sr_flag']
),
files AS (
    SELECT *,
        list_contains(header_names, time_prefix || 'pickup_datetime')
            AND list_contains(header_names, time_prefix || 'dropoff_datetime') AS readable
    FROM (
        SELECT *,
            CASE WHEN header_line = '' THEN []::VARCHAR[] ELSE string_split(
                translate(header_line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',')
            END AS header_names,
            row_number() OVER (
                PARTITION BY service_type, file_year, file_month ORDER BY published_at DESC, file_id DESC
            ) = 1 AS is_current
        FROM source_files JOIN declared_columns USING (service_type)
    )
),
records AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1 AS record_index
    FROM csv_lines JOIN files USING (file_id)
    WHERE replace(line_text, ' ', '') <> ''
),
declared_fields AS (
    SELECT *,
        CASE
            WHEN name IN ('store_and_fwd_flag', 'hvfhs_license_num', 'dispatching_base_num') THEN true
            WHEN name LIKE '%datetime' THEN field NOT LIKE '0000%'
                AND regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                AND try_cast(field AS TIMESTAMP) IS NOT NULL
            WHEN name IN ('vendorid', 'passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid',
                'payment_type', 'trip_type', 'sr_flag') THEN regexp_full_match(field, '-?[0-9]{1,9}(\.0)?')
            ELSE regexp_full_match(field, '-?([0-9]{1,9}|[0-9]{0,9}\.[0-9]{1,2})')
        END AS well_formed
    FROM (
        SELECT line_id, name, list_position(header_names, name) AS place,
            string_split(line_text, ',')[list_position(header_names, name)] AS field
        FROM (SELECT line_id, line_text, header_names, unnest(declared) AS name FROM records)
    )
    WHERE field <> ''
),
typed_fields AS (
    SELECT line_id,
        arg_min(name, place) FILTER (NOT well_formed) AS malformed_name,
        arg_min(field, place) FILTER (NOT well_formed) AS malformed_text,
        max(good) FILTER (name = 'vendorid')::DOUBLE::BIGINT AS vendorid,
        max(good) FILTER (name = 'dispatching_base_num') AS dispatching_base_num,
        max(good) FILTER (name LIKE '%pickup_datetime')::TIMESTAMP AS pickup_datetime,
        max(good) FILTER (name LIKE '%dropoff_datetime')::TIMESTAMP AS dropoff_datetime,
        max(good) FILTER (name = 'store_and_fwd_flag') AS store_and_fwd_flag,
        max(good) FILTER (name = 'pulocationid')::DOUBLE::BIGINT AS pulocationid,
        max(good) FILTER (name = 'dolocationid')::DOUBLE::BIGINT AS dolocationid,
        max(good) FILTER (name = 'passenger_count')::DOUBLE::INT AS passenger_count,
        max(good) FILTER (name = 'trip_distance')::DOUBLE AS trip_distance,
        max(good) FILTER (name = 'fare_amount')::DOUBLE AS fare_amount,
        max(good) FILTER (name = 'extra')::DOUBLE AS extra,
        max(good) FILTER (name = 'mta_tax')::DOUBLE AS mta_tax,
        max(good) FILTER (name = 'tip_amount')::DOUBLE AS tip_amount,
        max(good) FILTER (name = 'tolls_amount')::DOUBLE AS tolls_amount,
        max(good) FILTER (name = 'improvement_surcharge')::DOUBLE AS improvement_surcharge,
        max(good) FILTER (name = 'total_amount')::DOUBLE AS total_amount,
        max(good) FILTER (name = 'congestion_surcharge')::DOUBLE AS congestion_surcharge,
        max(good) FILTER (name = 'sr_flag')::DOUBLE::INT AS sr_flag
    FROM (SELECT *, CASE WHEN well_formed THEN field END AS good FROM declared_fields)
    GROUP BY line_id
),
typed_records AS (
    SELECT *,
        CASE
            WHEN NOT readable THEN 'unreadable_file'
            WHEN len(string_split(line_text, ',')) <> len(header_names) THEN 'field_count'
            WHEN malformed_name IS NOT NULL THEN 'malformed_field'
        END AS reason
    FROM records LEFT JOIN typed_fields USING (line_id)
),
checked_files AS (
    SELECT files.*, coalesce(record_count, 0) AS record_count, readable AND coalesce(bad_records, 0) = 0 AS sound
    FROM files LEFT JOIN (
        SELECT file_id, count(*) AS record_count, count(reason) AS bad_records FROM typed_records GROUP BY file_id
    ) USING (file_id)
),
inferred_columns AS (
    SELECT file_id, column_no::INT AS column_no, column_name,
        CASE
            WHEN bool_and(regexp_full_match(nullif(field, ''), '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(nullif(field, ''), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'double'
            WHEN bool_and(length(field) = 19 AND field NOT LIKE '0000%'
                AND strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM field
            ) FILTER (field <> '') THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        count(*) FILTER (field <> '') AS value_count, count(*) FILTER (field = '') AS empty_count
    FROM (
        SELECT file_id, unnest(string_split(header_line, ',')) AS column_name,
            generate_subscripts(header_names, 1) AS column_no
        FROM files
        WHERE header_line <> ''
    )
    LEFT JOIN (
        SELECT file_id, unnest(string_split(line_text, ',')) AS field, generate_subscripts(header_names, 1) AS column_no
        FROM records
        WHERE len(string_split(line_text, ',')) = len(header_names)
    ) USING (file_id, column_no)
    GROUP BY ALL
)
