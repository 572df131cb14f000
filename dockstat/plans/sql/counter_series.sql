-- Cumulative counters per series at each 60-second bucket end holding an event.
WITH b AS (
    SELECT metric, labels, (floor(epoch_us(ts) / 60000000) + 1) * 60000000 AS e, sum(value) AS v
    FROM pipeline_events WHERE metric LIKE '%\_total' ESCAPE '\'
    GROUP BY metric, labels, 3
)
SELECT make_timestamp(CAST(e AS BIGINT)) AS ts, metric, labels,
       sum(v) OVER (PARTITION BY metric, labels ORDER BY e) AS value
FROM b
