-- Every landed document classified as accepted or rejected, with the first reason.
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
)
SELECT url, CASE WHEN contains(url, 'station_status') THEN 'status' ELSE 'information' END AS kind,
       http_status, fetched_at, reject_reason IS NULL AS accepted, reject_reason,
       CAST(CASE WHEN reject_reason IS NULL THEN json_array_length(body, '$.data.stations') ELSE 0 END AS INTEGER) AS station_count,
       CASE WHEN reject_reason IS NULL THEN CASE WHEN regexp_matches(trim(json_extract_string(body, '$.last_updated')), '^-?[0-9]+$') THEN TRY_CAST(trim(json_extract_string(body, '$.last_updated')) AS BIGINT) END END AS last_updated
FROM v
