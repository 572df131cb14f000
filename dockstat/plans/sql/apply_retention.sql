-- Raw status rows kept under a six-month retention at 2024-09-05 00:00:00.
SELECT * FROM raw_station_status
WHERE CAST(ingestion_date + INTERVAL 6 MONTH AS TIMESTAMP) > TIMESTAMP '2024-09-05 00:00:00'
