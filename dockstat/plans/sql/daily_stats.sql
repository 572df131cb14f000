-- The daily station table (sample_minutes 1, as_of 2024-03-11 00:00:00).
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
),
steps AS (
    SELECT station_id, measurement_date, hour, num_bikes_available AS b, num_bikes_mechanical AS m, num_bikes_electric AS e,
           lag(num_bikes_available) OVER w AS pb, lag(num_bikes_mechanical) OVER w AS pm, lag(num_bikes_electric) OVER w AS pe
    FROM fact
    WINDOW w AS (PARTITION BY station_id, measurement_date
                 ORDER BY measurement_time, ingestion_timestamp, num_bikes_available, num_bikes_mechanical, num_bikes_electric)
),
per_hour AS (
    SELECT station_id, measurement_date, hour, avg(occupancy_rate) AS occ, max(num_bikes_available) AS maxb
    FROM fact GROUP BY station_id, measurement_date, hour
),
peaks AS (
    SELECT station_id, measurement_date,
           arg_max(hour, struct_pack(o := occ, n := -hour)) FILTER (WHERE hour BETWEEN 6 AND 11) AS peak_hour_morning,
           arg_max(maxb, struct_pack(o := occ, n := -hour)) FILTER (WHERE hour BETWEEN 6 AND 11) AS peak_bikes_morning,
           arg_max(hour, struct_pack(o := occ, n := -hour)) FILTER (WHERE hour BETWEEN 16 AND 21) AS peak_hour_evening,
           arg_max(maxb, struct_pack(o := occ, n := -hour)) FILTER (WHERE hour BETWEEN 16 AND 21) AS peak_bikes_evening
    FROM per_hour GROUP BY station_id, measurement_date
),
rot AS (
    SELECT station_id, measurement_date, CAST(coalesce(sum(greatest(pb - b, 0)), 0) AS BIGINT) AS estimated_rotations
    FROM steps GROUP BY station_id, measurement_date
),
day AS (
    SELECT station_id, measurement_date,
           avg(num_bikes_available) AS avg_bikes_available, min(num_bikes_available) AS min_bikes_available,
           max(num_bikes_available) AS max_bikes_available, avg(num_bikes_mechanical) AS avg_bikes_mechanical,
           avg(num_bikes_electric) AS avg_bikes_electric, avg(num_docks_available) AS avg_docks_available,
           avg(occupancy_rate) AS avg_occupancy_rate, avg(availability_rate) AS avg_availability_rate,
           sum(is_empty) / 60.0 AS hours_empty, sum(is_full) / 60.0 AS hours_full,
           sum(is_critical) / 60.0 AS hours_critical, sum(is_operational) / 60.0 AS hours_operational,
           count(*) AS nb_measurements
    FROM fact GROUP BY station_id, measurement_date
)
SELECT d.station_id, d.measurement_date AS date,
       CAST(isodow(d.measurement_date) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(d.measurement_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       avg_bikes_available, min_bikes_available, max_bikes_available, avg_bikes_mechanical, avg_bikes_electric,
       avg_docks_available, avg_occupancy_rate, avg_availability_rate,
       CAST(peak_hour_morning AS INTEGER) AS peak_hour_morning, peak_bikes_morning,
       CAST(peak_hour_evening AS INTEGER) AS peak_hour_evening, peak_bikes_evening,
       hours_empty, hours_full, hours_critical, hours_operational,
       estimated_rotations, nb_measurements, nb_measurements / 1440.0 AS completeness_rate,
       TIMESTAMP '2024-03-11 00:00:00' AS computed_at
FROM day d
JOIN peaks p USING (station_id, measurement_date)
JOIN rot r USING (station_id, measurement_date)
