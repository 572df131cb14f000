-- Recent status messages lacking bike or dock counts (hour up to 2024-03-10 18:00:00, limit 100).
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
)
SELECT 'null_bikes' AS "check", CAST(b AS BIGINT) AS observed, CAST(100 AS BIGINT) AS threshold, 'warning' AS severity, b <= 100 AS passed FROM counts
UNION ALL
SELECT 'null_docks', CAST(d AS BIGINT), CAST(100 AS BIGINT), 'warning', d <= 100 FROM counts
