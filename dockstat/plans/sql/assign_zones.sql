-- District and quarter of each current station from the smallest containing box.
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
),
cur AS (SELECT station_id, lat, lon FROM dim WHERE is_current = 1),
hits AS (
    SELECT c.station_id, z.zone_id, z.arrondissement, z.quartier,
           (z.lat_max - z.lat_min) * (z.lon_max - z.lon_min) AS area
    FROM cur c JOIN zones z
      ON z.lat_min <= z.lat_max AND z.lon_min <= z.lon_max
     AND c.lat BETWEEN z.lat_min AND z.lat_max AND c.lon BETWEEN z.lon_min AND z.lon_max
),
best AS (
    SELECT station_id, arg_min(struct_pack(zone_id := zone_id, arrondissement := arrondissement, quartier := quartier),
                               struct_pack(a := area, z := zone_id)) AS b
    FROM hits GROUP BY station_id
)
SELECT c.station_id, b.b.zone_id AS zone_id, b.b.arrondissement AS arrondissement, b.b.quartier AS quartier
FROM cur c LEFT JOIN best b USING (station_id)
