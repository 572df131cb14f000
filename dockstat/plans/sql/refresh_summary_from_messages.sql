-- Station summary at 2024-03-10 18:00:00 over the raw tables, and over the rows that messages add if these pass the checks.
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
loaded_info AS (
    WITH m AS (
        SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
        FROM feed_messages WHERE topic = 'station_information'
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
           coalesce(json_extract_string(v, '$.stationCode'), '') AS stationCode,
           coalesce(json_extract_string(v, '$.name'), '') AS name,
           coalesce(TRY_CAST(json_extract_string(v, '$.lat') AS DOUBLE), 0.0) AS lat,
           coalesce(TRY_CAST(json_extract_string(v, '$.lon') AS DOUBLE), 0.0) AS lon,
           coalesce(TRY_CAST(trim(json_extract_string(v, '$.capacity')) AS INTEGER), 0) AS capacity,
           coalesce(CASE WHEN json_type(v, '$.rental_methods') = 'VARCHAR' THEN json_extract_string(v, '$.rental_methods') WHEN json_type(v, '$.rental_methods') = 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.rental_methods') AS VARCHAR) END, '[]') AS rental_methods,
           coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) AS ingestion_timestamp,
           coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.api_last_updated')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.api_last_updated')) AS BIGINT) END, 0) AS api_last_updated,
           CAST(make_timestamp(coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) * 1000000) AS DATE) AS ingestion_date,
           '' AS raw_message
    FROM k
),
checks AS (
    SELECT count(*) FILTER (WHERE t > epoch(TIMESTAMP '2024-03-10 18:00:00') - 600 AND t <= epoch(TIMESTAMP '2024-03-10 18:00:00')) > 0
           AND count(DISTINCT station_id) >= 10 AS passed
    FROM (SELECT station_id, ingestion_timestamp AS t FROM raw_station_status UNION ALL SELECT station_id, ingestion_timestamp FROM loaded)
),
status AS (
    SELECT * FROM raw_station_status UNION ALL SELECT * FROM loaded WHERE (SELECT passed FROM checks)
),
info AS (
    SELECT * FROM raw_station_info UNION ALL SELECT * FROM loaded_info WHERE (SELECT passed FROM checks)
),
names AS (
    SELECT station_id,
           x.stationCode AS stationCode, x.name AS name, x.lat AS lat, x.lon AS lon, x.capacity AS capacity,
           x.rental_methods AS rental_methods, x.ingestion_timestamp AS ingestion_timestamp,
           x.api_last_updated AS api_last_updated, x.ingestion_date AS ingestion_date, x.raw_message AS raw_message
    FROM (
        SELECT station_id,
               max(struct_pack(ingestion_timestamp := ingestion_timestamp, api_last_updated := api_last_updated,
                               stationCode := stationCode, name := name, lat := lat, lon := lon, capacity := capacity,
                               rental_methods := rental_methods, ingestion_date := ingestion_date, raw_message := raw_message)) AS x
        FROM info GROUP BY station_id
    )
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
    FROM status
),
recent AS (SELECT * FROM fact WHERE measurement_date >= DATE '2024-03-10' - INTERVAL 30 DAY AND measurement_time <= TIMESTAMP '2024-03-10 18:00:00'),
s AS (
    SELECT station_id,
           avg(num_bikes_available) AS avg_bikes_available_alltime,
           avg(occupancy_rate) AS avg_occupancy_rate_alltime,
           avg(num_bikes_available) FILTER (WHERE is_weekend = 0) AS avg_bikes_weekday,
           avg(num_bikes_available) FILTER (WHERE is_weekend = 1) AS avg_bikes_weekend,
           avg(occupancy_rate) * 100 AS popularity_score,
           CASE WHEN avg(occupancy_rate) > 0.7 THEN 1 ELSE 0 END AS is_hotspot,
           CAST(sum(is_empty) AS BIGINT) AS days_empty_last_month,
           CAST(sum(is_full) AS BIGINT) AS days_full_last_month,
           avg(is_operational) AS avg_operational_rate,
           min(measurement_date) AS first_seen, max(measurement_date) AS last_seen,
           count(DISTINCT measurement_date) AS nb_days_active
    FROM recent GROUP BY station_id
)
SELECT s.station_id, coalesce(d.name, '') AS station_name,
       avg_bikes_available_alltime, avg_occupancy_rate_alltime, avg_bikes_weekday, avg_bikes_weekend,
       popularity_score, is_hotspot, days_empty_last_month, days_full_last_month, avg_operational_rate,
       0 AS best_hour_to_take_bike, 0 AS best_hour_to_return_bike, CAST(100.0 AS DOUBLE) AS reliability_score, CAST(100.0 AS DOUBLE) AS data_quality_score,
       first_seen, last_seen, nb_days_active, TIMESTAMP '2024-03-10 18:00:00' AS updated_at
FROM s LEFT JOIN names d USING (station_id)
