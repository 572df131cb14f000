-- Network-wide mean bikes per clock hour.
WITH fact AS (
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
    FROM raw_station_status
)
SELECT date_trunc('hour', measurement_time) AS hour_timestamp, avg(num_bikes_available) AS avg_bikes FROM fact GROUP BY 1
