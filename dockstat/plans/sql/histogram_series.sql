-- Cumulative latency histogram series per 60-second bucket holding an observation.
WITH obs AS (
    SELECT metric, labels, (floor(epoch_us(ts) / 60000000) + 1) * 60000000 AS e, value
    FROM pipeline_events WHERE metric IN ('api_response_seconds', 'batch_processing_seconds')
),
bounds AS (
    SELECT * FROM (VALUES
        ('api_response_seconds', '0.1', 0.1), ('api_response_seconds', '0.25', 0.25), ('api_response_seconds', '0.5', 0.5),
        ('api_response_seconds', '1.0', 1.0), ('api_response_seconds', '2.5', 2.5), ('api_response_seconds', '5.0', 5.0),
        ('api_response_seconds', '10.0', 10.0), ('api_response_seconds', '+Inf', 'inf'::DOUBLE),
        ('batch_processing_seconds', '0.01', 0.01), ('batch_processing_seconds', '0.05', 0.05), ('batch_processing_seconds', '0.1', 0.1),
        ('batch_processing_seconds', '0.25', 0.25), ('batch_processing_seconds', '0.5', 0.5), ('batch_processing_seconds', '1.0', 1.0),
        ('batch_processing_seconds', '2.5', 2.5), ('batch_processing_seconds', '5.0', 5.0), ('batch_processing_seconds', '+Inf', 'inf'::DOUBLE)
    ) AS t(metric, le, bound)
),
per_bucket AS (
    SELECT o.metric || '_bucket' AS metric, map_from_entries(list_sort(list_append(map_entries(o.labels), {'key': 'le', 'value': b.le}))) AS labels,
           o.e, CAST(count(*) FILTER (WHERE o.value <= b.bound) AS DOUBLE) AS v
    FROM obs o JOIN bounds b ON o.metric = b.metric
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT metric || '_sum', labels, e, sum(value) FROM obs GROUP BY 1, 2, 3
    UNION ALL
    SELECT metric || '_count', labels, e, CAST(count(*) AS DOUBLE) FROM obs GROUP BY 1, 2, 3
)
SELECT make_timestamp(CAST(e AS BIGINT)) AS ts, metric, labels, sum(v) OVER (PARTITION BY metric, labels ORDER BY e) AS value
FROM per_bucket
