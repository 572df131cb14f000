-- Latest ingestion time per station.
SELECT station_id, max(ingestion_timestamp) AS derniere_mise_a_jour,
       make_timestamp(max(ingestion_timestamp) * 1000000) AS derniere_mise_a_jour_readable
FROM raw_station_status GROUP BY station_id
