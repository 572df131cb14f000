-- Latest raw information row per station.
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
