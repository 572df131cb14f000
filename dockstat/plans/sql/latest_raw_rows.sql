-- The 10 newest raw rows by ingestion time.
SELECT * FROM raw_station_status
ORDER BY ingestion_timestamp DESC, station_id DESC, last_reported DESC, num_bikes_available DESC,
         num_bikes_available_types DESC, num_docks_available DESC, is_installed DESC, is_returning DESC,
         is_renting DESC, api_last_updated DESC, ingestion_date DESC, raw_message DESC
LIMIT 10
