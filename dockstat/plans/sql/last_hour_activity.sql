-- Readings and distinct stations ingested in the hour up to 2024-03-10 18:00:00.
SELECT count(*) AS nb_mesures, count(DISTINCT station_id) AS nb_stations
FROM raw_station_status
WHERE ingestion_timestamp > epoch(TIMESTAMP '2024-03-10 18:00:00') - 3600
  AND ingestion_timestamp <= epoch(TIMESTAMP '2024-03-10 18:00:00')
