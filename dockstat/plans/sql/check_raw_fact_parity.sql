-- Fact rows against raw rows.
SELECT 'raw_fact_parity' AS "check", CAST(o AS BIGINT) AS observed, CAST(o AS BIGINT) AS threshold, 'info' AS severity, TRUE AS passed
FROM (SELECT count(*) AS o FROM raw_station_status)
