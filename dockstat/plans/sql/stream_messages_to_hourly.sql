-- Hourly statistics (as_of 2024-03-11 00:00:00) over the status rows that messages hold.
WITH loaded AS (
    WITH m AS (
        SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
        FROM feed_messages WHERE topic = 'station_status'
    ),
    d AS (
        SELECT TRY(decode(value)) AS v, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS msg_s FROM m
    ),
    k AS (
        SELECT v, msg_s FROM d
        WHERE CASE WHEN coalesce(json_valid(v), FALSE) THEN json_type(v) = 'OBJECT' ELSE FALSE END
          AND json_extract_string(v, '$.station_id') <> ''
    )
    SELECT json_extract_string(v, '$.station_id') AS station_id,
           coalesce(TRY_CAST(trim(json_extract_string(v, '$.num_bikes_available')) AS INTEGER), 0) AS num_bikes_available,
           coalesce(CASE WHEN json_type(v, '$.num_bikes_available_types') = 'VARCHAR' THEN json_extract_string(v, '$.num_bikes_available_types') WHEN json_type(v, '$.num_bikes_available_types') = 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.num_bikes_available_types') AS VARCHAR) END, '[]') AS num_bikes_available_types,
           coalesce(TRY_CAST(trim(json_extract_string(v, '$.num_docks_available')) AS INTEGER), 0) AS num_docks_available,
           CASE WHEN lower(trim(json_extract_string(v, '$.is_installed'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(v, '$.is_installed'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(v, '$.is_installed')) AS INTEGER), 0) END AS is_installed,
           CASE WHEN lower(trim(json_extract_string(v, '$.is_returning'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(v, '$.is_returning'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(v, '$.is_returning')) AS INTEGER), 0) END AS is_returning,
           CASE WHEN lower(trim(json_extract_string(v, '$.is_renting'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(v, '$.is_renting'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(v, '$.is_renting')) AS INTEGER), 0) END AS is_renting,
           coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.last_reported')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.last_reported')) AS BIGINT) END, 0) AS last_reported,
           coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) AS ingestion_timestamp,
           coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.api_last_updated')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.api_last_updated')) AS BIGINT) END, 0) AS api_last_updated,
           CAST(make_timestamp(coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) * 1000000) AS DATE) AS ingestion_date,
           '' AS raw_message
    FROM k
),
fact AS (
    SELECT
        station_id,
        make_timestamp(last_reported * 1000000) AS measurement_time,
        CAST(make_timestamp(last_reported * 1000000) AS DATE) AS measurement_date,
        CAST(hour(make_timestamp(last_reported * 1000000)) AS INTEGER) AS hour,
        CAST(isodow(make_timestamp(last_reported * 1000000)) AS INTEGER) AS day_of_week,
        CASE WHEN isodow(make_timestamp(last_reported * 1000000)) >= 6 THEN 1 ELSE 0 END AS is_weekend,
        num_bikes_available,
        CAST(CASE WHEN coalesce(json_valid(num_bikes_available_types), FALSE) THEN CASE WHEN json_type(num_bikes_available_types) = 'ARRAY' THEN coalesce(list_sum(list_transform(json_extract(num_bikes_available_types, '$[*]'), lambda e: CASE WHEN json_type(e, '$.mechanical') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.mechanical') AS INTEGER) ELSE 0 END)), 0) ELSE 0 END ELSE 0 END AS INTEGER) AS num_bikes_mechanical,
        CAST(CASE WHEN coalesce(json_valid(num_bikes_available_types), FALSE) THEN CASE WHEN json_type(num_bikes_available_types) = 'ARRAY' THEN coalesce(list_sum(list_transform(json_extract(num_bikes_available_types, '$[*]'), lambda e: CASE WHEN json_type(e, '$.ebike') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.ebike') AS INTEGER) ELSE 0 END)), 0) ELSE 0 END ELSE 0 END AS INTEGER) AS num_bikes_electric,
        num_docks_available,
        num_bikes_available + num_docks_available AS num_docks_total,
        CASE WHEN num_bikes_available + num_docks_available > 0
             THEN CAST(num_bikes_available AS DOUBLE) / (num_bikes_available + num_docks_available) ELSE 0.0 END AS occupancy_rate,
        CASE WHEN num_bikes_available + num_docks_available > 0
             THEN CAST(num_docks_available AS DOUBLE) / (num_bikes_available + num_docks_available) ELSE 0.0 END AS availability_rate,
        is_installed,
        is_renting,
        is_returning,
        CASE WHEN is_renting = 1 AND is_returning = 1 THEN 1 ELSE 0 END AS is_operational,
        CASE WHEN num_bikes_available = 0 THEN 1 ELSE 0 END AS is_empty,
        CASE WHEN num_docks_available = 0 THEN 1 ELSE 0 END AS is_full,
        CASE WHEN num_bikes_available + num_docks_available > 0
              AND CAST(num_docks_available AS DOUBLE) / (num_bikes_available + num_docks_available) < 0.2 THEN 1 ELSE 0 END AS is_critical,
        last_reported,
        ingestion_timestamp
    FROM loaded
)

SELECT
    station_id,
    make_timestamp(h * 1000000) AS hour_timestamp,
    CAST(make_timestamp(h * 1000000) AS DATE) AS date,
    CAST(hour(make_timestamp(h * 1000000)) AS INTEGER) AS hour,
    CAST(isodow(make_timestamp(h * 1000000)) AS INTEGER) AS day_of_week,
    CASE WHEN isodow(make_timestamp(h * 1000000)) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    avg(num_bikes_available) AS avg_bikes_available,
    min(num_bikes_available) AS min_bikes_available,
    max(num_bikes_available) AS max_bikes_available,
    quantile_cont(num_bikes_available, 0.5) AS median_bikes_available,
    avg(num_bikes_mechanical) AS avg_bikes_mechanical,
    avg(num_bikes_electric) AS avg_bikes_electric,
    avg(num_docks_available) AS avg_docks_available,
    min(num_docks_available) AS min_docks_available,
    max(num_docks_available) AS max_docks_available,
    avg(occupancy_rate) AS avg_occupancy_rate,
    avg(availability_rate) AS avg_availability_rate,
    CAST(sum(is_empty) AS BIGINT) AS minutes_empty,
    CAST(sum(is_full) AS BIGINT) AS minutes_full,
    CAST(sum(is_critical) AS BIGINT) AS minutes_critical,
    CAST(sum(is_operational) AS BIGINT) AS minutes_operational,
    count(*) AS nb_measurements,
    min(measurement_time) AS first_measurement,
    max(measurement_time) AS last_measurement,
    TIMESTAMP '2024-03-11 00:00:00' AS computed_at
FROM (SELECT *, last_reported - (last_reported % 3600 + 3600) % 3600 AS h FROM fact)
GROUP BY station_id, h
