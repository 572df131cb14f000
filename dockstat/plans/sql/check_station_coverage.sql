-- Distinct stations of the raw status table against 1,000.
SELECT 'station_coverage' AS "check", CAST(o AS BIGINT) AS observed, CAST(1000 AS BIGINT) AS threshold, 'error' AS severity, o >= 1000 AS passed
FROM (SELECT count(DISTINCT station_id) AS o FROM raw_station_status)
