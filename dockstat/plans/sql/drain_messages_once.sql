-- Raw status rows from status-topic messages, once per message identity.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM feed_messages WHERE topic = 'station_status'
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
       coalesce(TRY_CAST(trim(json_extract_string(v, '$.num_bikes_available')) AS INTEGER), 0) AS num_bikes_available,
       coalesce(CASE WHEN json_type(v, '$.num_bikes_available_types') = 'VARCHAR' THEN json_extract_string(v, '$.num_bikes_available_types') WHEN json_type(v, '$.num_bikes_available_types') = 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.num_bikes_available_types') AS VARCHAR) END, '[]') AS num_bikes_available_types,
       coalesce(TRY_CAST(trim(json_extract_string(v, '$.num_docks_available')) AS INTEGER), 0) AS num_docks_available,
       CASE WHEN lower(trim(json_extract_string(v, '$.is_installed'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(v, '$.is_installed'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(v, '$.is_installed')) AS INTEGER), 0) END AS is_installed,
       CASE WHEN lower(trim(json_extract_string(v, '$.is_returning'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(v, '$.is_returning'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(v, '$.is_returning')) AS INTEGER), 0) END AS is_returning,
       CASE WHEN lower(trim(json_extract_string(v, '$.is_renting'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(v, '$.is_renting'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(v, '$.is_renting')) AS INTEGER), 0) END AS is_renting,
       coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.last_reported')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.last_reported')) AS BIGINT) END, 0) AS last_reported,
       coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) AS ingestion_timestamp,
       coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.api_last_updated')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.api_last_updated')) AS BIGINT) END, 0) AS api_last_updated,
       CAST(make_timestamp(coalesce(CASE WHEN regexp_matches(trim(json_extract_string(v, '$.ingestion_timestamp')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(v, '$.ingestion_timestamp')) AS BIGINT) END, msg_s) * 1000000) AS DATE) AS ingestion_date,
       '' AS raw_message
FROM k
