"""Pipeline-health metrics from the event log and from scraped samples.

``pipeline_events`` holds one row per metric update (an increment, an
observation or a gauge value); ``metric_samples`` holds scraped cumulative
values. A series is a metric name plus its exact label set.

``counter_rate`` reproduces the monitoring system's reset-aware rate with
edge extrapolation. Each sample is fanned out to the evaluation times whose
range contains it (range / step of them), so the rate at every time is one
grouped aggregate; a sample's predecessor, needed to detect counter resets,
comes from a window per series and day (see :func:`with_previous_sample`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.functions.labels import label, label_key, labels_from_key, without_label
from dockstat.functions.timeutil import to_epoch_seconds, ts_lit

MICROS = 1_000_000

# Latency histogram bucket bounds in seconds, and their `le` label text.
API_RESPONSE_BOUNDS = [0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
API_RESPONSE_LE = ["0.1", "0.25", "0.5", "1.0", "2.5", "5.0", "10.0"]
BATCH_PROCESSING_BOUNDS = [0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0]
BATCH_PROCESSING_LE = ["0.01", "0.05", "0.1", "0.25", "0.5", "1.0", "2.5", "5.0"]
HISTOGRAMS = {
    "api_response_seconds": (API_RESPONSE_BOUNDS, API_RESPONSE_LE),
    "batch_processing_seconds": (BATCH_PROCESSING_BOUNDS, BATCH_PROCESSING_LE),
}

# Dashboard colour band of the buffer-size gauge: yellow from 50, red from 90.
GAUGE_YELLOW = 50
GAUGE_RED = 90

COUNTER_SUFFIXES = "(_total|_bucket|_sum|_count)$"


def _step_end(ts: Column, step_seconds: int) -> Column:
    """End (exclusive) of the step bucket holding ``ts``, in microseconds."""
    step = int(step_seconds) * MICROS
    return (F.floor(F.unix_micros(ts) / step) + 1) * step


def counter_series(events: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Cumulative labelled counters from the log of increments, sampled at each step end.

    One row per series and step bucket holding an event: the sum of the
    series' increments before the bucket end. Increments are summed per
    bucket first, so the running total runs over buckets, not events.
    """
    inc = events.filter(F.col("metric").endswith("_total")).select(
        "metric", label_key(F.col("labels")).alias("_k"), _step_end(F.col("ts"), step_seconds).alias("_end"), "value"
    )
    per_bucket = inc.groupBy("metric", "_k", "_end").agg(F.sum("value").alias("_v"))
    w = Window.partitionBy("metric", "_k").orderBy("_end").rowsBetween(Window.unboundedPreceding, 0)
    return per_bucket.select(
        F.timestamp_micros(F.col("_end")).alias("ts"),
        "metric",
        labels_from_key(F.col("_k")).alias("labels"),
        F.sum("_v").over(w).alias("value"),
    )


def histogram_series(events: DataFrame, step_seconds: int = 60, histograms=None) -> DataFrame:
    """Cumulative histogram series (``_bucket`` per bound and ``+Inf``, ``_sum``, ``_count``) per step.

    Each observation is counted in every bucket whose bound it does not
    exceed; per-bucket counts are summed per step before the running total.
    """
    hists = histograms or HISTOGRAMS
    obs = events.filter(F.col("metric").isin(*hists.keys())).select(
        "metric", label_key(F.col("labels")).alias("_k"), _step_end(F.col("ts"), step_seconds).alias("_end"), "value"
    )
    bounds = None
    for name, (bs, les) in hists.items():
        arr = F.array(
            *[F.struct(F.lit(le).alias("le"), F.lit(float(b)).alias("b")) for b, le in zip(bs, les)],
            F.struct(F.lit("+Inf").alias("le"), F.lit(float("inf")).alias("b")),
        )
        bounds = F.when(F.col("metric") == name, arr) if bounds is None else bounds.when(F.col("metric") == name, arr)
    per_bound = obs.select("metric", "_k", "_end", "value", F.explode(bounds).alias("_bd")).groupBy(
        "metric", "_k", "_end", F.col("_bd.le").alias("le")
    ).agg(F.count_if(F.col("value") <= F.col("_bd.b")).cast("double").alias("_v"))
    buckets = per_bound.select(
        F.concat("metric", F.lit("_bucket")).alias("metric"),
        F.array_sort(F.array_union("_k", F.array(F.struct(F.lit("le").alias("key"), F.col("le").alias("value"))))).alias("_k"),
        "_end",
        "_v",
    )
    totals = obs.groupBy("metric", "_k", "_end").agg(
        F.sum("value").alias("_sum"), F.count(F.lit(1)).cast("double").alias("_count")
    )
    sums = totals.select(F.concat("metric", F.lit("_sum")).alias("metric"), "_k", "_end", F.col("_sum").alias("_v"))
    counts = totals.select(F.concat("metric", F.lit("_count")).alias("metric"), "_k", "_end", F.col("_count").alias("_v"))
    allrows = buckets.unionByName(sums).unionByName(counts)
    w = Window.partitionBy("metric", "_k").orderBy("_end").rowsBetween(Window.unboundedPreceding, 0)
    return allrows.select(
        F.timestamp_micros(F.col("_end")).alias("ts"),
        "metric",
        labels_from_key(F.col("_k")).alias("labels"),
        F.sum("_v").over(w).alias("value"),
    )


def gauge_latest(samples: DataFrame, as_of, metric: str = "buffer_size", lookback_seconds: int = 300) -> DataFrame:
    """Latest value per gauge series in ``(as_of - lookback, as_of]``, with its colour band."""
    end = to_epoch_seconds(as_of)
    recent = samples.filter(
        (F.col("metric") == metric) & (F.col("ts") > ts_lit(end - lookback_seconds)) & (F.col("ts") <= ts_lit(end))
    )
    latest = recent.groupBy(label_key(F.col("labels")).alias("_k")).agg(F.max(F.struct("ts", "value")).alias("_l"))
    v = F.col("_l.value")
    return latest.select(
        labels_from_key(F.col("_k")).alias("labels"),
        F.col("_l.ts").alias("ts"),
        v.alias("value"),
        F.when(v >= GAUGE_RED, "red").when(v >= GAUGE_YELLOW, "yellow").otherwise("green").alias("band"),
    )


def evaluation_bounds(samples: DataFrame) -> tuple[Column, Column]:
    """First and last sample time of the whole table (microseconds), as scalar subqueries."""
    bounds = samples.select(F.unix_micros("ts").alias("u"))
    return bounds.agg(F.min("u")).scalar(), bounds.agg(F.max("u")).scalar()


DAY_MICROS = 86400 * MICROS


def with_previous_sample(pts: DataFrame, reach_us: int) -> DataFrame:
    """Add each sample's predecessor in its series (``_pu`` time, ``_pv`` value) when within ``reach_us``, and the next one's time (``_nu``).

    Samples are ordered by time, then value. The window runs per series and
    UTC day, so one busy series never gathers all its samples in one task.
    Samples in the last ``reach_us`` of a day are also copied into the next
    day's window (and dropped again after the lag), so a day's first
    sample still sees its predecessor whenever that one is close enough to
    matter; a predecessor further back is left NULL, which the rate ignores.
    """
    day = F.floor(F.col("_u") / DAY_MICROS).cast("long")
    near_end = F.col("_u") >= (day + 1) * DAY_MICROS - reach_us
    copies = F.when(
        near_end,
        F.array(F.struct(day.alias("d"), F.lit(False).alias("ghost")), F.struct((day + 1).alias("d"), F.lit(True).alias("ghost"))),
    ).otherwise(F.array(F.struct(day.alias("d"), F.lit(False).alias("ghost"))))
    spread = pts.select("*", F.inline(copies))
    w = Window.partitionBy("metric", "_k", "d").orderBy("_u", "value")
    return (
        spread.withColumn("_pu", F.lag("_u").over(w))
        .withColumn("_pv", F.lag("value").over(w))
        .withColumn("_nu", F.lead("_u").over(w))
        .filter(~F.col("ghost"))
        .drop("d", "ghost")
    )


def counter_rate(
    samples: DataFrame,
    range_seconds: int = 300,
    step_seconds: int = 15,
    metrics=None,
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Reset-aware per-second rate of every cumulative series over a sliding range.

    Evaluation times are the multiples of ``step_seconds`` between the first
    and last sample time of ``samples`` (or ``bounds``). For each series and
    time t the samples with ``t - range <= ts <= t`` count (exact repeats
    once); fewer than two give no row. The increase adds back the value
    before each drop, the start edge is capped where the counter would reach
    zero, and both edges extrapolate by the gap when it is under 1.1 mean
    spacings, else by half a spacing. Output: ``ts, metric, labels, rate``
    plus ``_k`` (the comparable label key).
    """
    lo_all, hi_all = bounds if bounds is not None else evaluation_bounds(samples)
    rng = int(range_seconds) * MICROS
    step = int(step_seconds) * MICROS
    series = samples.filter(F.col("metric").rlike(COUNTER_SUFFIXES))
    if metrics is not None:
        series = series.filter(F.col("metric").isin(*metrics))
    pts = series.select(
        "metric", label_key(F.col("labels")).alias("_k"), F.unix_micros("ts").alias("_u"), "value"
    ).dropDuplicates(["metric", "_k", "_u", "value"])
    pts = with_previous_sample(pts, rng)
    pts = pts.select(
        "metric", "_k", "_u", "value",
        F.col("_pu"),
        F.when(F.col("value") < F.col("_pv"), F.col("_pv")).otherwise(F.lit(0.0)).alias("_reset"),
        # Of samples with equal times, the smallest can come first in a range and the largest last.
        F.when(F.col("_pu").isNull() | (F.col("_pu") < F.col("_u")), F.col("_u")).alias("_opens"),
        F.when(F.col("_nu").isNull() | (F.col("_nu") > F.col("_u")), F.col("_u")).alias("_closes"),
    )
    first_t = F.greatest(F.col("_u"), lo_all)
    last_t = F.least(F.col("_u") + rng, hi_all)
    t_lo = (F.ceil(first_t / step) * step).cast("long")
    t_hi = (F.floor(last_t / step) * step).cast("long")
    fan = pts.filter(t_lo <= t_hi).select(
        "*", F.explode(F.sequence(t_lo, t_hi, F.lit(step).cast("long"))).alias("_t")
    )
    in_range_reset = F.when(F.col("_pu") >= F.col("_t") - rng, F.col("_reset")).otherwise(F.lit(0.0))
    # Plain numbers as aggregates let Spark hash the fanned-out rows; for structs it would have to sort them.
    agg = fan.groupBy("metric", "_k", "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_u").alias("_first_u"),
        F.min_by("value", "_opens").alias("_first_v"),
        F.max("_u").alias("_last_u"),
        F.max_by("value", "_closes").alias("_last_v"),
        F.sum(in_range_reset).alias("_resets"),
    ).filter(F.col("_n") >= 2)
    first_v = F.col("_first_v")
    increase = F.col("_last_v") - first_v + F.col("_resets")
    sampled = (F.col("_last_u") - F.col("_first_u")) / MICROS
    avg = sampled / (F.col("_n") - 1)
    start0 = (F.col("_first_u") - (F.col("_t") - rng)) / MICROS
    to_zero = sampled * first_v / increase
    start = F.when((increase > 0) & (first_v >= 0) & (to_zero < start0), to_zero).otherwise(start0)
    end = (F.col("_t") - F.col("_last_u")) / MICROS
    extended = (
        sampled
        + F.when(start < avg * 1.1, start).otherwise(avg / 2)
        + F.when(end < avg * 1.1, end).otherwise(avg / 2)
    )
    rate = F.try_divide(increase * extended, sampled) / float(range_seconds)
    return agg.select(
        F.timestamp_micros(F.col("_t")).alias("ts"),
        "metric",
        labels_from_key(F.col("_k")).alias("labels"),
        rate.alias("rate"),
        "_k",
    )


# Dashboard throughput panels: panel name, metric, and a required `status` label (or None).
THROUGHPUT_PANELS = [
    ("produced_success", "messages_produced_total", "success"),
    ("produced_error", "messages_produced_total", "error"),
    ("consumed", "messages_consumed_total", None),
    ("inserted", "rows_inserted_total", None),
    ("api_errors", "api_errors_total", None),
    ("insert_errors", "insertion_errors_total", None),
]


def throughput_per_minute(samples: DataFrame, range_seconds: int = 60, step_seconds: int = 15) -> DataFrame:
    """Per-minute rates of the produced, consumed, inserted and error counters, one row per panel."""
    metrics = sorted({m for _, m, _ in THROUGHPUT_PANELS})
    rates = counter_rate(samples, range_seconds, step_seconds, metrics=metrics)
    panel = None
    for name, metric, status in THROUGHPUT_PANELS:
        cond = F.col("metric") == metric
        if status is not None:
            cond = cond & (label(F.col("labels"), "status") == status)
        panel = F.when(cond, name) if panel is None else panel.when(cond, name)
    return rates.select("ts", panel.alias("panel"), "labels", (F.col("rate") * 60).alias("per_minute")).filter(
        F.col("panel").isNotNull()
    )


LATENCY_QUANTILES = [0.5, 0.95, 0.99]


def latency_quantiles(
    samples: DataFrame,
    metric: str = "api_response_seconds_bucket",
    qs=LATENCY_QUANTILES,
    range_seconds: int = 300,
    step_seconds: int = 15,
) -> DataFrame:
    """Quantiles of a latency histogram per series from bucket rates.

    Buckets of one series and time (the same labels without ``le``) are
    gathered into a short sorted array; the quantile interpolates inside the
    first bucket whose rate reaches q x the ``+Inf`` rate, the lowest bucket
    starting at 0. A quantile in ``+Inf`` gives the highest finite bound;
    no observations give NULL.
    """
    rates = counter_rate(samples, range_seconds, step_seconds, metrics=[metric])
    le_text = label(F.col("labels"), "le")
    le_num = F.when(le_text == "+Inf", F.lit(float("inf"))).otherwise(le_text.try_cast("double"))
    grouped = rates.filter(le_num.isNotNull()).groupBy("ts", without_label(F.col("_k"), "le").alias("_g")).agg(
        F.array_sort(F.collect_list(F.struct(le_num.alias("le"), F.col("rate").alias("r")))).alias("_b")
    )
    inf_rate = F.try_element_at(F.filter("_b", lambda x: x["le"] == float("inf")), F.lit(1))["r"]
    finite = F.filter("_b", lambda x: x["le"] != float("inf"))
    top_finite = F.try_element_at(finite, F.lit(-1))["le"]
    out = []
    for q in qs:
        rank = inf_rate * float(q)
        b = F.try_element_at(F.filter("_b", lambda x: x["r"] >= rank), F.lit(1))
        below = F.try_element_at(F.filter("_b", lambda x: x["le"] < b["le"]), F.lit(-1))
        lower = F.coalesce(below["le"], F.lit(0.0))
        prev_r = F.coalesce(below["r"], F.lit(0.0))
        inside = lower + (b["le"] - lower) * (rank - prev_r) / (b["r"] - prev_r)
        value = (
            F.when(inf_rate.isNull() | (inf_rate == 0), F.lit(None).cast("double"))
            .when(b["le"] == float("inf"), top_finite)
            .otherwise(inside)
        )
        out.append(F.struct(F.lit(float(q)).alias("quantile"), value.alias("seconds")))
    return grouped.select(
        "ts", labels_from_key(F.col("_g")).alias("labels"), F.inline(F.array(*out))
    )


def error_ratio(samples: DataFrame, range_seconds: int = 300, step_seconds: int = 15, bounds=None) -> DataFrame:
    """Insertion error ratio per label set: ``e / (r + e)`` on rates; NULL when both are 0.

    Series of the two counters match on equal label sets; the match is a
    conditional aggregate over the union of both rate series, not a join.
    """
    e_m, r_m = "insertion_errors_total", "rows_inserted_total"
    rates = counter_rate(samples, range_seconds, step_seconds, metrics=[e_m, r_m], bounds=bounds)
    paired = rates.groupBy("ts", "_k").agg(
        F.max(F.when(F.col("metric") == e_m, F.col("rate"))).alias("_e"),
        F.max(F.when(F.col("metric") == r_m, F.col("rate"))).alias("_r"),
    ).filter(F.col("_e").isNotNull() & F.col("_r").isNotNull())
    total = F.col("_r") + F.col("_e")
    return paired.select(
        "ts",
        labels_from_key(F.col("_k")).alias("labels"),
        F.when(total != 0, F.col("_e") / total).alias("error_ratio"),
        "_k",
    )


def ingest_stats(events: DataFrame) -> DataFrame:
    """Totals per instance from the event log: messages, rows, batches, API calls and errors."""
    m = F.col("metric")
    status = label(F.col("labels"), "status")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("value"))), F.lit(0.0))

    return events.groupBy(label(F.col("labels"), "instance").alias("instance")).agg(
        total((m == "messages_produced_total") & (status == "success")).alias("produced_ok"),
        total((m == "messages_produced_total") & (status == "error")).alias("produced_errors"),
        total(m == "messages_consumed_total").alias("consumed"),
        total(m == "rows_inserted_total").alias("rows_inserted"),
        F.count_if(m == "batch_processing_seconds").alias("insert_batches"),
        total(m == "insertion_errors_total").alias("insert_errors"),
        total(m == "api_calls_total").alias("api_calls"),
        total(m == "api_errors_total").alias("api_errors"),
    )
