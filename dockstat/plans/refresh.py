"""The scheduled refresh: health, ingest, quality gate, summary rebuild and layer counts.

One run does the data steps of the five-minute schedule as Spark jobs:

1. feed health of the latest fetch of each feed;
2. ingest: landed documents into raw rows (rejects quarantined) and a
   bounded drain of the message log into the raw tables;
3. facts of the stored and the newly loaded raw rows, each reading once,
   whether it came by document, by message or both;
4. the quality gate over these raw rows, their facts and the messages;
5. if no error check failed, rebuild the station summary (replaced whole);
6. row counts of the raw, fact, hourly and summary layers.

It returns one row per step with its outcome. A failed gate skips the
rebuild instead of failing the run, so the report is always complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import schemas
from dockstat.operators import aggregates as A
from dockstat.operators import dimensions as D
from dockstat.operators import quality as Q
from dockstat.operators.facts import dedup_readings, status_to_fact
from dockstat.plans.common import FACT_SCHEMA, LIVE_CHECK_TIME, raw_info, raw_status, read_back
from dockstat.sources import feeds as Fd
from dockstat.sources.tables import append_table, new_work_dir, read_table, replace_table
from dockstat.streaming import ingest as SI
from dockstat.streaming.runner import read_stream

REPORT_SCHEMA = "step string, status string, detail string, row_count bigint"


def stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table that this run wrote under ``root``."""
    schema = schemas.TABLES[table]
    return read_back(spark, os.path.join(root, table), schema.fieldNames(), schema)


def refresh_run_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME, min_stations: int = 1000) -> DataFrame:
    """Run the scheduled refresh over a data folder and report each step."""
    work = new_work_dir(spark, "refresh_run")
    steps = []

    snapshots = read_table(spark, data_dir, "feed_snapshots")
    latest = Fd.feed_health(snapshots).groupBy("endpoint").agg(F.max(F.struct("fetched_at", "healthy", "station_count")).alias("l"))
    health = {r["endpoint"]: r["l"] for r in latest.collect()}
    healthy = bool(health) and all(v["healthy"] for v in health.values())
    steps.append(("feed_health", "ok" if healthy else "unhealthy",
                  ", ".join(f"{k}: {v['station_count']} stations" for k, v in sorted(health.items())),
                  sum(int(v["station_count"]) for v in health.values())))

    validated = Fd.validate_feed(snapshots).persist()
    try:
        replace_table(Fd.rejected_documents(validated), os.path.join(work, "feed_quarantine"))
        landed = os.path.join(work, "landed")
        append_table(Fd.explode_status_feed(validated), os.path.join(landed, "raw_station_status"), "ingestion_date", ["station_id"])
        append_table(Fd.explode_info_feed(validated), os.path.join(landed, "raw_station_info"), "ingestion_date", ["station_id"])
    finally:
        validated.unpersist()
    landed_status = stored(spark, landed, "raw_station_status")
    steps.append(("ingest_snapshots", "ok", "status rows from accepted documents", landed_status.count()))

    consumed = os.path.join(work, "consumed")
    SI.start_message_ingest(read_stream(spark, data_dir, "feed_messages"), consumed, os.path.join(work, "_checkpoint"))
    consumed_status = SI.read_loaded(spark, consumed, "raw_station_status")
    steps.append(("drain_messages", "ok", "status rows loaded from messages", consumed_status.count()))

    raw = raw_status(spark, data_dir).unionByName(landed_status).unionByName(consumed_status)
    info = raw_info(spark, data_dir).unionByName(stored(spark, landed, "raw_station_info")).unionByName(SI.read_loaded(spark, consumed, "raw_station_info"))
    fact_path = os.path.join(work, "fact_station_availability")
    append_table(dedup_readings(status_to_fact(raw)), fact_path, "measurement_date", ["station_id", "measurement_time"])
    fact = read_back(spark, fact_path, FACT_SCHEMA.fieldNames(), FACT_SCHEMA)

    report = Q.quality_report(raw, fact, read_table(spark, data_dir, "feed_messages"), as_of, min_stations).collect()
    for r in report:
        steps.append((f"check_{r['check']}", "passed" if r["passed"] else f"failed_{r['severity']}",
                      f"observed {r['observed']} / threshold {r['threshold']}", int(r["observed"])))

    n_summary = 0
    try:
        Q.enforce(report)
    except Q.QualityGateError as failure:
        steps.append(("rebuild_summary", "skipped", str(failure), 0))
    else:
        current = D.current_stations(D.build_dim_stations(info, built_at=as_of))
        version = replace_table(A.station_summary(fact, current, as_of), os.path.join(work, "agg_station_summary"), ["station_id"])
        n_summary = spark.read.parquet(version).count()
        steps.append(("rebuild_summary", "ok", "summary replaced", n_summary))

    hourly = A.hourly_stats(fact, as_of).count()
    steps.append(("count_raw_station_status", "ok", "rows", raw.count()))
    steps.append(("count_fact_station_availability", "ok", "rows", fact.count()))
    steps.append(("count_agg_hourly_stats", "ok", "rows", hourly))
    steps.append(("count_agg_station_summary", "ok", "rows" if n_summary else "not rebuilt", n_summary))
    return spark.createDataFrame(steps, REPORT_SCHEMA)
