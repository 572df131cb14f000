-- Bikes and docks over the capacity valid at measurement time.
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
), info_poll AS (
    SELECT station_id, ingestion_timestamp,
           arg_max(struct_pack(stationCode := stationCode, name := name, lat := lat, lon := lon, capacity := capacity,
                               has_creditcard := CASE WHEN json_valid(rental_methods) AND list_contains(CAST(json_extract_string(rental_methods, '$[*]') AS VARCHAR[]), 'CREDITCARD') THEN 1 ELSE 0 END),
                   struct_pack(a := api_last_updated, b := stationCode, c := name, d := lat, e := lon, f := capacity, g := rental_methods, h := ingestion_date, i := raw_message)) AS attrs
    FROM raw_station_info
    GROUP BY station_id, ingestion_timestamp
),
info_seq AS (
    SELECT station_id, ingestion_timestamp, attrs,
           lag(attrs) OVER (PARTITION BY station_id ORDER BY ingestion_timestamp) AS prev_attrs
    FROM info_poll
),
versions AS (
    SELECT station_id, ingestion_timestamp, attrs
    FROM info_seq
    WHERE prev_attrs IS NULL OR prev_attrs IS DISTINCT FROM attrs
),
dim AS (
    SELECT station_id,
           attrs.stationCode AS stationCode, attrs.name AS name, attrs.lat AS lat, attrs.lon AS lon,
           attrs.capacity AS capacity, attrs.has_creditcard AS has_creditcard,
           make_timestamp(ingestion_timestamp * 1000000) AS valid_from,
           coalesce(make_timestamp(lead(ingestion_timestamp) OVER (PARTITION BY station_id ORDER BY ingestion_timestamp) * 1000000),
                    TIMESTAMP '2099-12-31 00:00:00') AS valid_to,
           CASE WHEN lead(ingestion_timestamp) OVER (PARTITION BY station_id ORDER BY ingestion_timestamp) IS NULL THEN 1 ELSE 0 END AS is_current
    FROM versions
)
SELECT f.station_id, f.measurement_time, f.ingestion_timestamp, f.num_bikes_available, f.num_docks_available, d.capacity,
       CASE WHEN d.capacity <> 0 THEN CAST(f.num_bikes_available AS DOUBLE) / d.capacity END AS capacity_occupancy_rate,
       CASE WHEN d.capacity <> 0 THEN CAST(f.num_docks_available AS DOUBLE) / d.capacity END AS capacity_availability_rate
FROM fact f LEFT JOIN dim d
  ON d.station_id = f.station_id AND d.valid_from <= f.measurement_time AND f.measurement_time < d.valid_to
