-- Rows ingested in the ten minutes up to 2024-03-10 18:00:00.
SELECT 'freshness' AS "check", CAST(o AS BIGINT) AS observed, CAST(1 AS BIGINT) AS threshold, 'error' AS severity, o >= 1 AS passed
FROM (SELECT count(*) AS o FROM raw_station_status
      WHERE ingestion_timestamp > epoch(TIMESTAMP '2024-03-10 18:00:00') - 600
        AND ingestion_timestamp <= epoch(TIMESTAMP '2024-03-10 18:00:00'))
