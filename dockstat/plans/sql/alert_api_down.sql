-- APIDown alert states (hold 300 s) from 300 s rates evaluated every 15 s.
WITH s AS (
    SELECT DISTINCT metric, labels, epoch_us(ts) AS u, value FROM metric_samples
    WHERE regexp_matches(metric, '(_total|_bucket|_sum|_count)$') AND metric IN ('api_calls_total', 'api_errors_total')
),
p AS (
    SELECT *, lag(value) OVER w AS pv, lag(u) OVER w AS pu FROM s
    WINDOW w AS (PARTITION BY metric, labels ORDER BY u, value)
),
b AS (SELECT min(epoch_us(ts)) AS lo, max(epoch_us(ts)) AS hi FROM metric_samples),
grid AS (
    SELECT unnest(range(CAST(ceil(lo / 15000000) * 15000000 AS BIGINT), CAST(floor(hi / 15000000) * 15000000 AS BIGINT) + 1, 15000000)) AS t
    FROM b
),
agg AS (
    SELECT g.t, p.metric, p.labels, count(*) AS n,
           min(struct_pack(u := p.u, v := p.value)) AS f, max(struct_pack(u := p.u, v := p.value)) AS l,
           sum(CASE WHEN p.pu >= g.t - 300000000 AND p.value < p.pv THEN p.pv ELSE 0 END) AS resets
    FROM grid g JOIN p ON p.u BETWEEN g.t - 300000000 AND g.t
    GROUP BY g.t, p.metric, p.labels HAVING count(*) >= 2
),
calc AS (
    SELECT t, metric, labels, n, f.v AS fv, l.v - f.v + resets AS inc, (l.u - f.u) / 1e6 AS sampled,
           (f.u - (t - 300000000)) / 1e6 AS start0, (t - l.u) / 1e6 AS end0
    FROM agg
),
calc2 AS (
    SELECT *, sampled / (n - 1) AS avg_gap,
           CASE WHEN inc > 0 AND fv >= 0 AND sampled * fv / inc < start0 THEN sampled * fv / inc ELSE start0 END AS start1
    FROM calc
),
rates AS (
    SELECT make_timestamp(t) AS ts, t, metric, labels,
           CASE WHEN sampled = 0 THEN NULL ELSE
             inc * (sampled + CASE WHEN start1 < avg_gap * 1.1 THEN start1 ELSE avg_gap / 2 END
                            + CASE WHEN end0 < avg_gap * 1.1 THEN end0 ELSE avg_gap / 2 END) / sampled / 300 END AS rate
    FROM calc2
), cond AS (
    SELECT DISTINCT ts, t, labels FROM rates
    WHERE (metric = 'api_calls_total' AND rate = 0) OR (metric = 'api_errors_total' AND rate > 0)
),
runs AS (
    SELECT *, sum(CASE WHEN pt IS NULL OR t - pt > 15000000 THEN 1 ELSE 0 END) OVER (PARTITION BY labels ORDER BY t) AS run
    FROM (SELECT *, lag(t) OVER (PARTITION BY labels ORDER BY t) AS pt FROM cond)
),
states AS (
    SELECT ts, labels, t, min(t) OVER (PARTITION BY labels, run) AS since FROM runs
)
SELECT ts, labels, CASE WHEN t - since >= 300000000 THEN 'firing' ELSE 'pending' END AS state,
       make_timestamp(since) AS active_since
FROM states
