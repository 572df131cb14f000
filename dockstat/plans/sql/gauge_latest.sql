-- Latest buffer-size gauge per series in the five minutes up to 2024-03-10 23:59:00.
SELECT labels, timezone('UTC', x.ts) AS ts, x.value AS value,
       CASE WHEN x.value >= 90 THEN 'red' WHEN x.value >= 50 THEN 'yellow' ELSE 'green' END AS band
FROM (
    SELECT labels, max(struct_pack(ts := ts, value := value)) AS x
    FROM metric_samples
    WHERE metric = 'buffer_size'
      AND ts > TIMESTAMPTZ '2024-03-10 23:54:00+00' AND ts <= TIMESTAMPTZ '2024-03-10 23:59:00+00'
    GROUP BY labels
)
