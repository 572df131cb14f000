-- Type 2 station dimension (station_key, created_at and updated_at are not stated here).
WITH info_poll AS (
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
SELECT station_id, stationCode, name, lat, lon, capacity, has_creditcard,
       CAST(NULL AS VARCHAR) AS arrondissement, CAST(NULL AS VARCHAR) AS quartier,
       valid_from, valid_to, is_current
FROM dim
