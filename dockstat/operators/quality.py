"""Runtime data-quality checks.

Each check is one small aggregate returning rows of
``(check, observed, threshold, severity, passed)``. ``quality_report``
gathers them so every result is reported before :func:`enforce` stops a run
whose error checks failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.functions.timeutil import SECONDS_PER_HOUR, to_epoch_seconds, ts_lit
from dockstat.sources.feeds import feed_kind, validate_feed
from dockstat.sources.messages import distinct_messages, null_count_messages

REPORT_SCHEMA = "check string, observed bigint, threshold bigint, severity string, passed boolean"


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails."""


def _row(check: str, observed: Column, threshold: Column, severity: str, passed: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        observed.cast("long").alias("observed"),
        threshold.cast("long").alias("threshold"),
        F.lit(severity).alias("severity"),
        passed.alias("passed"),
    )


def _rows(df: DataFrame, *rows: Column) -> DataFrame:
    """Turn one aggregated row into one output row per check."""
    return df.select(F.inline(F.array(*rows)))


def check_freshness(raw: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Error unless some raw row was ingested in the ``minutes`` up to ``as_of``."""
    end = to_epoch_seconds(as_of)
    t = F.col("ingestion_timestamp")
    agg = raw.filter((t > F.lit(end - minutes * 60)) & (t <= F.lit(end))).agg(F.count(F.lit(1)).alias("o"))
    return _rows(agg, _row("freshness", F.col("o"), F.lit(1), "error", F.col("o") >= 1))


def check_station_coverage(raw: DataFrame, minimum: int = 1000) -> DataFrame:
    """Error when the raw table holds fewer than ``minimum`` distinct station ids."""
    agg = raw.groupBy("station_id").agg(F.lit(1).alias("_")).agg(F.count(F.lit(1)).alias("o"))
    return _rows(agg, _row("station_coverage", F.col("o"), F.lit(minimum), "error", F.col("o") >= minimum))


def check_fact_populated(fact: DataFrame) -> DataFrame:
    """Error when the fact table is empty."""
    agg = fact.agg(F.count(F.lit(1)).alias("o"))
    return _rows(agg, _row("fact_populated", F.col("o"), F.lit(1), "error", F.col("o") >= 1))


def check_nulls(messages: DataFrame, as_of, limit: int = 100) -> DataFrame:
    """Warn when over ``limit`` status messages of the last hour lack bike or dock counts.

    Runs on the messages themselves, before defaults replace missing values.
    """
    end = to_epoch_seconds(as_of)
    # Copies of a message are equal, so the time filter can go first and reach the scan.
    recent = distinct_messages(
        messages.filter((F.col("timestamp") > ts_lit(end - SECONDS_PER_HOUR)) & (F.col("timestamp") <= ts_lit(end)))
    )
    agg = null_count_messages(recent).agg(
        F.count_if("null_bikes").alias("b"), F.count_if("null_docks").alias("d")
    )
    return _rows(
        agg,
        _row("null_bikes", F.col("b"), F.lit(limit), "warning", F.col("b") <= limit),
        _row("null_docks", F.col("d"), F.lit(limit), "warning", F.col("d") <= limit),
    )


def check_feeds_nonempty(snapshots: DataFrame, as_of) -> DataFrame:
    """Error if the latest status or information fetch up to ``as_of`` yields no station record.

    Rows yielded per document are counted with the same explode the ingest
    job uses; documents sharing the latest fetch time take the largest count. Only
    these are parsed: the latest times are found first, without reading bodies.
    """
    end = to_epoch_seconds(as_of)
    docs = snapshots.filter(F.col("fetched_at") <= F.lit(end)).withColumn("_kind", feed_kind(F.col("url")))
    latest = docs.groupBy("_kind").agg(F.max("fetched_at").alias("fetched_at"))
    yielded = _yield_counts(validate_feed(docs.join(F.broadcast(latest), ["_kind", "fetched_at"], "left_semi")))
    agg = yielded.agg(
        F.max(F.when(F.col("kind") == "status", F.struct("fetched_at", "n"))).alias("s"),
        F.max(F.when(F.col("kind") == "information", F.struct("fetched_at", "n"))).alias("i"),
    )
    s = F.coalesce(F.col("s.n"), F.lit(0))
    i = F.coalesce(F.col("i.n"), F.lit(0))
    return _rows(
        agg,
        _row("status_feed_nonempty", s, F.lit(1), "error", s >= 1),
        _row("info_feed_nonempty", i, F.lit(1), "error", i >= 1),
    )


def _yield_counts(validated: DataFrame) -> DataFrame:
    """Per document: how many raw rows it yields (0 when rejected)."""
    ids = F.transform(
        F.coalesce(F.col("_stations"), F.array().cast("array<string>")),
        lambda e: F.from_json(e, "struct<station_id:string>").getField("station_id"),
    )
    present = F.size(F.filter(ids, lambda x: x.isNotNull() & (x != "")))
    return validated.select(
        "kind", "fetched_at", F.when(F.col("accepted"), present).otherwise(0).cast("long").alias("n")
    )


def check_raw_fact_parity(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Informational: the fact row count should equal the raw row count."""
    facts = fact.agg(F.count(F.lit(1))).scalar()
    raws = raw.agg(F.count(F.lit(1))).scalar()
    one = raw.sparkSession.range(1)
    return _rows(one, _row("raw_fact_parity", facts, raws, "info", facts == raws))


def quality_report(raw: DataFrame, fact: DataFrame, messages: DataFrame, as_of, min_stations: int = 1000) -> DataFrame:
    """All runtime checks together: freshness, coverage, fact populated and the two null checks."""
    return (
        check_freshness(raw, as_of)
        .unionByName(check_station_coverage(raw, min_stations))
        .unionByName(check_fact_populated(fact))
        .unionByName(check_nulls(messages, as_of))
    )


def enforce(checks: list) -> None:
    """Raise :class:`QualityGateError` if an error check failed; ``checks`` are the collected rows of a report."""
    failed = [r["check"] for r in checks if r["severity"] == "error" and not r["passed"]]
    if failed:
        raise QualityGateError("error checks failed: " + ", ".join(failed))
