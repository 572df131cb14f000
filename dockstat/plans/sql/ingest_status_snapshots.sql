-- One raw status row per station entry of the accepted status documents.
WITH docs AS (
    SELECT url, http_status, fetched_at, body,
           CASE WHEN coalesce(json_valid(body), FALSE) THEN json_type(body) = 'OBJECT' ELSE FALSE END AS is_obj
    FROM feed_snapshots
),
v AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'transport_error'
                WHEN http_status <> 200 THEN 'http_status'
                WHEN NOT is_obj THEN 'bad_json'
                WHEN coalesce(json_type(body, '$.data'), '') <> 'OBJECT' THEN 'no_data'
                WHEN coalesce(json_type(body, '$.data.stations'), '') <> 'ARRAY' THEN 'no_stations' END AS reject_reason
    FROM docs
),
acc AS (
    SELECT fetched_at, CASE WHEN regexp_matches(trim(json_extract_string(body, '$.last_updated')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(body, '$.last_updated')) AS BIGINT) END AS last_updated, body
    FROM v WHERE reject_reason IS NULL AND contains(url, 'station_status')
),
e AS (
    SELECT fetched_at, last_updated, unnest(json_extract(body, '$.data.stations[*]')) AS e FROM acc
),
k AS (SELECT *, json_extract_string(e, '$.station_id') AS sid FROM e WHERE json_extract_string(e, '$.station_id') <> '')
SELECT sid AS station_id,
       coalesce(TRY_CAST(trim(json_extract_string(e, '$.num_bikes_available')) AS INTEGER), 0) AS num_bikes_available,
       coalesce(CASE WHEN json_type(e, '$.num_bikes_available_types') = 'VARCHAR' THEN json_extract_string(e, '$.num_bikes_available_types') WHEN json_type(e, '$.num_bikes_available_types') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.num_bikes_available_types') AS VARCHAR) END, '[]') AS num_bikes_available_types,
       coalesce(TRY_CAST(trim(json_extract_string(e, '$.num_docks_available')) AS INTEGER), 0) AS num_docks_available,
       CASE WHEN lower(trim(json_extract_string(e, '$.is_installed'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(e, '$.is_installed'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(e, '$.is_installed')) AS INTEGER), 0) END AS is_installed,
       CASE WHEN lower(trim(json_extract_string(e, '$.is_returning'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(e, '$.is_returning'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(e, '$.is_returning')) AS INTEGER), 0) END AS is_returning,
       CASE WHEN lower(trim(json_extract_string(e, '$.is_renting'))) = 'true' THEN 1 WHEN lower(trim(json_extract_string(e, '$.is_renting'))) = 'false' THEN 0 ELSE coalesce(TRY_CAST(trim(json_extract_string(e, '$.is_renting')) AS INTEGER), 0) END AS is_renting,
       coalesce(CASE WHEN regexp_matches(trim(json_extract_string(e, '$.last_reported')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(e, '$.last_reported')) AS BIGINT) END, last_updated) AS last_reported,
       fetched_at AS ingestion_timestamp,
       coalesce(last_updated, fetched_at) AS api_last_updated,
       CAST(make_timestamp(fetched_at * 1000000) AS DATE) AS ingestion_date,
       '' AS raw_message
FROM k
