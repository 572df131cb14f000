-- Facts derived from raw status (one per raw row).
SELECT 'fact_populated' AS "check", CAST(o AS BIGINT) AS observed, CAST(1 AS BIGINT) AS threshold, 'error' AS severity, o >= 1 AS passed
FROM (SELECT count(*) AS o FROM raw_station_status)
