-- Nearest other station with a bike and with a free dock at 2024-03-11 00:00:00, by comparing all pairs.
WITH state AS (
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
    SELECT station_id, x.measurement_time AS measurement_time, x.num_bikes_available AS num_bikes_available,
           x.num_docks_available AS num_docks_available, x.occupancy_rate AS occupancy_rate, x.is_empty AS is_empty,
           x.is_full AS is_full, x.is_operational AS is_operational, x.ingestion_timestamp AS ingestion_timestamp
    FROM (
        SELECT station_id,
               max(struct_pack(measurement_time := measurement_time, ingestion_timestamp := ingestion_timestamp,
                               num_bikes_available := num_bikes_available, num_docks_available := num_docks_available,
                               occupancy_rate := occupancy_rate, is_empty := is_empty, is_full := is_full,
                               is_operational := is_operational)) AS x
        FROM fact WHERE measurement_time <= TIMESTAMP '2024-03-11 00:00:00' GROUP BY station_id
    )
),
info AS (
    SELECT station_id,
           x.stationCode AS stationCode, x.name AS name, x.lat AS lat, x.lon AS lon, x.capacity AS capacity,
           x.rental_methods AS rental_methods, x.ingestion_timestamp AS ingestion_timestamp,
           x.api_last_updated AS api_last_updated, x.ingestion_date AS ingestion_date, x.raw_message AS raw_message
    FROM (
        SELECT station_id,
               max(struct_pack(ingestion_timestamp := ingestion_timestamp, api_last_updated := api_last_updated,
                               stationCode := stationCode, name := name, lat := lat, lon := lon, capacity := capacity,
                               rental_methods := rental_methods, ingestion_date := ingestion_date, raw_message := raw_message)) AS x
        FROM raw_station_info GROUP BY station_id
    )
),
station AS (
    SELECT state.*, lat, lon FROM state JOIN info USING (station_id) WHERE lat <> 0.0 AND lon <> 0.0
),
pair AS (
    SELECT a.station_id, b.station_id AS other, b.num_bikes_available > 0 AS bike, b.num_docks_available > 0 AS dock,
           2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS m
    FROM station a JOIN station b ON a.station_id <> b.station_id AND b.is_operational = 1
),
best AS (
    SELECT station_id, min(struct_pack(m := m, id := other)) FILTER (WHERE bike) AS b, min(struct_pack(m := m, id := other)) FILTER (WHERE dock) AS d
    FROM pair GROUP BY station_id
)
SELECT station_id, b.id AS bike_station_id, b.m AS bike_distance_m, d.id AS dock_station_id, d.m AS dock_distance_m
FROM station LEFT JOIN best USING (station_id)
