-- One raw information row per station entry of the accepted information documents.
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
    FROM v WHERE reject_reason IS NULL AND NOT contains(url, 'station_status')
),
e AS (
    SELECT fetched_at, last_updated, unnest(json_extract(body, '$.data.stations[*]')) AS e FROM acc
),
k AS (SELECT *, json_extract_string(e, '$.station_id') AS sid FROM e WHERE json_extract_string(e, '$.station_id') <> '')
SELECT sid AS station_id,
       coalesce(json_extract_string(e, '$.stationCode'), '') AS stationCode,
       coalesce(json_extract_string(e, '$.name'), '') AS name,
       coalesce(TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE), 0.0) AS lat,
       coalesce(TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE), 0.0) AS lon,
       coalesce(TRY_CAST(trim(json_extract_string(e, '$.capacity')) AS INTEGER), 0) AS capacity,
       coalesce(CASE WHEN json_type(e, '$.rental_methods') = 'VARCHAR' THEN json_extract_string(e, '$.rental_methods') WHEN json_type(e, '$.rental_methods') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.rental_methods') AS VARCHAR) END, '[]') AS rental_methods,
       fetched_at AS ingestion_timestamp,
       coalesce(last_updated, fetched_at) AS api_last_updated,
       CAST(make_timestamp(fetched_at * 1000000) AS DATE) AS ingestion_date,
       '' AS raw_message
FROM k
