-- p50, p95 and p99 of API response time per series from 300 s bucket rates.
WITH s AS (
    SELECT DISTINCT metric, labels, epoch_us(ts) AS u, value FROM metric_samples
    WHERE regexp_matches(metric, '(_total|_bucket|_sum|_count)$') AND metric = 'api_response_seconds_bucket'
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
),
bk AS (
    SELECT ts, t, map_from_entries(list_filter(map_entries(labels), lambda x: x.key <> 'le')) AS g,
           CASE WHEN labels['le'] = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(labels['le'] AS DOUBLE) END AS le, rate
    FROM rates
),
b2 AS (SELECT * FROM bk WHERE le IS NOT NULL),
inf AS (SELECT ts, g, max(rate) FILTER (WHERE le = 'inf'::DOUBLE) AS inf_rate,
               max(le) FILTER (WHERE le <> 'inf'::DOUBLE) AS top_finite FROM b2 GROUP BY ts, g),
q AS (SELECT CAST(q AS DOUBLE) AS q FROM (VALUES (0.5), (0.95), (0.99)) AS t(q)),
ranked AS (SELECT inf.*, q.q, q.q * inf.inf_rate AS rnk FROM inf, q),
pick AS (
    SELECT r.ts, r.g, r.q, r.inf_rate, r.top_finite, r.rnk,
           min(b2.le) FILTER (WHERE b2.rate >= r.rnk) AS ble
    FROM ranked r JOIN b2 ON b2.ts = r.ts AND b2.g = r.g
    GROUP BY ALL
),
picked AS (
    SELECT p.*, (SELECT rate FROM b2 WHERE b2.ts = p.ts AND b2.g = p.g AND b2.le = p.ble LIMIT 1) AS brate,
           (SELECT max(le) FROM b2 WHERE b2.ts = p.ts AND b2.g = p.g AND b2.le < p.ble) AS ple
    FROM pick p
),
picked2 AS (
    SELECT f.*, coalesce((SELECT rate FROM b2 WHERE b2.ts = f.ts AND b2.g = f.g AND b2.le = f.ple LIMIT 1), 0) AS prate
    FROM picked f
)
SELECT ts, g AS labels, q AS quantile,
       CASE WHEN inf_rate IS NULL OR inf_rate = 0 THEN NULL
            WHEN ble = 'inf'::DOUBLE THEN top_finite
            ELSE coalesce(ple, 0) + (ble - coalesce(ple, 0)) * (rnk - prate) / (brate - prate) END AS seconds
FROM picked2
