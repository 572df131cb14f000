-- All runtime checks at 2024-03-10 18:00:00.
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM feed_messages
),
recent AS (
    SELECT TRY(decode(value)) AS txt FROM msgs
    WHERE topic = 'station_status'
      AND "timestamp" > TIMESTAMPTZ '2024-03-10 17:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-10 18:00:00+00'
),
ok AS (SELECT txt FROM recent WHERE CASE WHEN coalesce(json_valid(txt), FALSE) THEN json_type(txt) = 'OBJECT' ELSE FALSE END),
counts AS (
    SELECT count(*) FILTER (WHERE json_extract(txt, '$.num_bikes_available') IS NULL OR json_type(txt, '$.num_bikes_available') = 'NULL') AS b,
           count(*) FILTER (WHERE json_extract(txt, '$.num_docks_available') IS NULL OR json_type(txt, '$.num_docks_available') = 'NULL') AS d
    FROM ok
),
fresh AS (SELECT count(*) AS o FROM raw_station_status
          WHERE ingestion_timestamp > epoch(TIMESTAMP '2024-03-10 18:00:00') - 600
            AND ingestion_timestamp <= epoch(TIMESTAMP '2024-03-10 18:00:00')),
cov AS (SELECT count(DISTINCT station_id) AS o FROM raw_station_status),
pop AS (SELECT count(*) AS o FROM raw_station_status)
SELECT 'freshness' AS "check", CAST(o AS BIGINT) AS observed, CAST(1 AS BIGINT) AS threshold, 'error' AS severity, o >= 1 AS passed FROM fresh
UNION ALL SELECT 'station_coverage', CAST(o AS BIGINT), CAST(1000 AS BIGINT), 'error', o >= 1000 FROM cov
UNION ALL SELECT 'fact_populated', CAST(o AS BIGINT), CAST(1 AS BIGINT), 'error', o >= 1 FROM pop
UNION ALL SELECT 'null_bikes', CAST(b AS BIGINT), CAST(100 AS BIGINT), 'warning', b <= 100 FROM counts
UNION ALL SELECT 'null_docks', CAST(d AS BIGINT), CAST(100 AS BIGINT), 'warning', d <= 100 FROM counts
