-- Raw information rows from information-topic messages, once per message identity.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM feed_messages WHERE topic = 'station_information'
),
d AS (
    SELECT TRY(decode(value)) AS v, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS msg_s FROM m
),
k AS (
    SELECT v, msg_s FROM d
    WHERE CASE WHEN coalesce(json_valid(v), FALSE) THEN json_type(v) = 'OBJECT' ELSE FALSE END
      AND json_extract_string(v, '$.station_id') <> ''
)
SELECT json_extract_string(v, '$.station_id') AS station_id,
       coalesce(json_extract_string(v, '$.stationCode'), '') AS stationCode,
       coalesce(json_extract_string(v, '$.name'), '') AS name,
       coalesce(TRY_CAST(json_extract_string(v, '$.lat') AS DOUBLE), 0.0) AS lat,
       coalesce(TRY_CAST(json_extract_string(v, '$.lon') AS DOUBLE), 0.0) AS lon,
       coalesce(TRY_CAST(trim(json_extract_string(v, '$.capacity')) AS INTEGER), 0) AS capacity,
       coalesce(CASE WHEN json_type(v, '$.rental_methods') = 'VARCHAR' THEN json_extract_string(v, '$.rental_methods') WHEN json_type(v, '$.rental_methods') = 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.rental_methods') AS VARCHAR) END, '[]') AS rental_methods,
       coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) AS ingestion_timestamp,
       coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.api_last_updated')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.api_last_updated')) AS BIGINT) END, 0) AS api_last_updated,
       CAST(make_timestamp(coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) * 1000000) AS DATE) AS ingestion_date,
       '' AS raw_message
FROM k
