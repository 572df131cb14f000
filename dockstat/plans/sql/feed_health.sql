-- Health of each fetch: HTTP 200 and a parsable body, with the station count.
WITH h AS (
    SELECT url, fetched_at, http_status, body,
           coalesce(http_status = 200 AND json_valid(body), FALSE) AS healthy
    FROM feed_snapshots
)
SELECT url, CASE WHEN contains(url, 'status') THEN 'station_status' ELSE 'station_information' END AS endpoint,
       fetched_at, http_status, healthy,
       CAST(CASE WHEN healthy THEN CASE WHEN json_type(body, '$.data.stations') = 'ARRAY'
                                   THEN json_array_length(body, '$.data.stations') ELSE 0 END ELSE 0 END AS INTEGER) AS station_count
FROM h
