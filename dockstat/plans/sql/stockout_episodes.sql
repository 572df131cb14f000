-- Longest runs of empty and of full readings per station, over one fact per station and known report time.
WITH reading AS (
    SELECT station_id, make_timestamp(last_reported * 1000000) AS t, x.b AS bikes, x.d AS docks
    FROM (
        SELECT station_id, last_reported,
               min(struct_pack(i := ingestion_timestamp, b := num_bikes_available, d := num_docks_available)) AS x
        FROM (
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
            SELECT x.station_id, x.measurement_time, x.measurement_date, x.hour, x.day_of_week, x.is_weekend, x.num_bikes_available,
                   x.num_bikes_mechanical, x.num_bikes_electric, x.num_docks_available, x.num_docks_total, x.occupancy_rate,
                   x.availability_rate, x.is_installed, x.is_renting, x.is_returning, x.is_operational, x.is_empty, x.is_full,
                   x.is_critical, x.last_reported, x.ingestion_timestamp
            FROM (
                SELECT min(struct_pack(ingestion_timestamp := ingestion_timestamp, station_id := station_id, measurement_time := measurement_time,
                                       measurement_date := measurement_date, hour := hour, day_of_week := day_of_week, is_weekend := is_weekend,
                                       num_bikes_available := num_bikes_available, num_bikes_mechanical := num_bikes_mechanical,
                                       num_bikes_electric := num_bikes_electric, num_docks_available := num_docks_available,
                                       num_docks_total := num_docks_total, occupancy_rate := occupancy_rate, availability_rate := availability_rate,
                                       is_installed := is_installed, is_renting := is_renting, is_returning := is_returning,
                                       is_operational := is_operational, is_empty := is_empty, is_full := is_full, is_critical := is_critical,
                                       last_reported := last_reported)) AS x
                FROM fact GROUP BY station_id, last_reported
            )
        )
        WHERE last_reported <> 0 GROUP BY station_id, last_reported
    )
),
kinds AS (
    SELECT station_id, 'empty' AS kind, t, bikes = 0 AS is_on FROM reading
    UNION ALL SELECT station_id, 'full', t, docks = 0 FROM reading
),
numbered AS (
    SELECT *, lead(t) OVER w AS next_t, row_number() OVER w - row_number() OVER (PARTITION BY station_id, kind, is_on ORDER BY t) AS run
    FROM kinds WINDOW w AS (PARTITION BY station_id, kind ORDER BY t)
)
SELECT station_id, kind, min(t) AS started_at, CASE WHEN count(next_t) = count(*) THEN max(next_t) END AS ended_at, count(*) AS readings,
       CASE WHEN count(next_t) = count(*) THEN epoch(max(next_t) - min(t)) / 60 END AS minutes
FROM numbered WHERE is_on GROUP BY station_id, kind, run
