-- Rows yielded by the latest status and information fetch up to 2024-03-10 18:00:00.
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
yields AS (
    SELECT CASE WHEN contains(url, 'station_status') THEN 'status' ELSE 'information' END AS kind, fetched_at,
           CASE WHEN reject_reason IS NULL THEN
               (SELECT count(*) FROM (SELECT unnest(json_extract(body, '$.data.stations[*]')) AS e) WHERE json_extract_string(e, '$.station_id') <> '')
           ELSE 0 END AS n
    FROM v WHERE fetched_at <= epoch(TIMESTAMP '2024-03-10 18:00:00')
),
latest AS (
    SELECT kind, max(struct_pack(f := fetched_at, n := n)) AS x FROM yields GROUP BY kind
),
s AS (SELECT coalesce(max(x.n) FILTER (WHERE kind = 'status'), 0) AS st, coalesce(max(x.n) FILTER (WHERE kind = 'information'), 0) AS inf FROM latest)
SELECT 'status_feed_nonempty' AS "check", CAST(st AS BIGINT) AS observed, CAST(1 AS BIGINT) AS threshold, 'error' AS severity, st >= 1 AS passed FROM s
UNION ALL SELECT 'info_feed_nonempty', CAST(inf AS BIGINT), CAST(1 AS BIGINT), 'error', inf >= 1 FROM s
