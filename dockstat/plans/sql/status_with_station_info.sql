-- Each raw status row with its station's latest information row.
WITH latest AS (
    SELECT station_id,
           max(struct_pack(ingestion_timestamp := ingestion_timestamp, api_last_updated := api_last_updated,
                           stationCode := stationCode, name := name, lat := lat, lon := lon, capacity := capacity,
                           rental_methods := rental_methods, ingestion_date := ingestion_date, raw_message := raw_message)) AS x
    FROM raw_station_info GROUP BY station_id
)
SELECT s.station_id, s.num_bikes_available, s.num_docks_available, s.last_reported, s.ingestion_timestamp,
       l.x.name AS name, l.x.lat AS lat, l.x.lon AS lon, l.x.capacity AS capacity
FROM raw_station_status s LEFT JOIN latest l USING (station_id)
