"""Alert states with a hold time, from conditions evaluated every step.

A condition is true at some evaluation times of a series. Consecutive true
evaluations (one step apart) form a run; a false or missing evaluation ends
it. Inside a run the alert is pending until it has held for ``hold``
seconds, then firing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.functions.labels import label, labels_from_key
from dockstat.operators.metrics import counter_rate, error_ratio, evaluation_bounds

ALERT_COLUMNS = ["ts", "labels", "state", "active_since"]


def alert_states(true_rows: DataFrame, hold_seconds: int, step_seconds: int = 15) -> DataFrame:
    """Pending or firing state for each true evaluation ``(ts, labels, _k)``.

    Runs are found with the gaps-and-islands pattern: a run starts where
    the previous true time is missing or more than one step earlier, and a
    running sum numbers the runs of each series.
    """
    t = F.unix_micros("ts")
    w = Window.partitionBy("_k").orderBy(t)
    starts = true_rows.withColumn(
        "_new", F.when(F.lag(t).over(w).isNull() | (t - F.lag(t).over(w) > step_seconds * 1_000_000), 1).otherwise(0)
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    since = F.min("ts").over(Window.partitionBy("_k", "_run"))
    held = F.unix_micros("ts") - F.unix_micros("active_since") >= hold_seconds * 1_000_000
    return starts.withColumn("active_since", since).select(
        "ts", "labels", F.when(held, "firing").otherwise("pending").alias("state"), "active_since"
    )


def series_or(left: DataFrame, right: DataFrame, keys=("ts", "_k")) -> DataFrame:
    """All series of ``left``, plus those of ``right`` with no match in ``left`` on ``keys``."""
    keys = list(keys)
    return left.unionByName(right.join(left.select(*keys), keys, "left_anti"))


def _rate_equals_zero(samples: DataFrame, metric: str, status: str | None, range_seconds: int, step_seconds: int) -> DataFrame:
    rates = counter_rate(samples, range_seconds, step_seconds, metrics=[metric], bounds=evaluation_bounds(samples))
    if status is not None:
        rates = rates.filter(label(F.col("labels"), "status") == status)
    return rates.filter(F.col("rate") == 0).select("ts", "labels", "_k")


def alert_producer_inactive(samples: DataFrame, hold_seconds: int = 300, range_seconds: int = 300, step_seconds: int = 15) -> DataFrame:
    """Warning: no successful message sends (rate 0 over the range), held for ``hold``."""
    cond = _rate_equals_zero(samples, "messages_produced_total", "success", range_seconds, step_seconds)
    return alert_states(cond, hold_seconds, step_seconds)


def alert_consumer_inactive(samples: DataFrame, hold_seconds: int = 300, range_seconds: int = 300, step_seconds: int = 15) -> DataFrame:
    """Warning: no messages consumed (rate 0 over the range), held for ``hold``."""
    cond = _rate_equals_zero(samples, "messages_consumed_total", None, range_seconds, step_seconds)
    return alert_states(cond, hold_seconds, step_seconds)


def alert_high_error_rate(samples: DataFrame, threshold: float = 0.1, hold_seconds: int = 120, range_seconds: int = 300, step_seconds: int = 15) -> DataFrame:
    """Critical: insertion error ratio above ``threshold``, held for ``hold``."""
    ratio = error_ratio(samples, range_seconds, step_seconds, bounds=evaluation_bounds(samples))
    cond = ratio.filter(F.col("error_ratio") > threshold).select("ts", "labels", "_k")
    return alert_states(cond, hold_seconds, step_seconds)


def alert_api_down(samples: DataFrame, hold_seconds: int = 300, range_seconds: int = 300, step_seconds: int = 15) -> DataFrame:
    """Critical: no feed API calls or any API errors over the range, held for ``hold``.

    The series are the label sets whose call rate is 0, plus those whose
    error rate is positive. Both counters' rates come from one pass, and one
    aggregate merges label sets that meet both conditions.
    """
    calls, errors = "api_calls_total", "api_errors_total"
    rates = counter_rate(samples, range_seconds, step_seconds, metrics=[calls, errors], bounds=evaluation_bounds(samples))
    down = ((F.col("metric") == calls) & (F.col("rate") == 0)) | ((F.col("metric") == errors) & (F.col("rate") > 0))
    series = rates.filter(down).select("ts", "_k").distinct().withColumn("labels", labels_from_key(F.col("_k")))
    return alert_states(series, hold_seconds, step_seconds)


# The four alerts with their severities, in dashboard order.
ALERTS = [
    ("ProducerInactive", "warning", alert_producer_inactive),
    ("ConsumerInactive", "warning", alert_consumer_inactive),
    ("HighErrorRate", "critical", alert_high_error_rate),
    ("APIDown", "critical", alert_api_down),
]


def all_alert_states(samples: DataFrame) -> DataFrame:
    """The four alerts' states, tagged with alert name and severity."""
    out = None
    for name, severity, fn in ALERTS:
        part = fn(samples).select(F.lit(name).alias("alert"), F.lit(severity).alias("severity"), *ALERT_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out
