-- Raw status rows and distinct stations per ingestion day, newest first.
SELECT CAST(make_timestamp(ingestion_timestamp * 1000000) AS DATE) AS date,
       count(*) AS nb_lignes, count(DISTINCT station_id) AS nb_stations_distinctes
FROM raw_station_status GROUP BY 1 ORDER BY 1 DESC
