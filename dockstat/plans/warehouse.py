"""Jobs that keep a standing warehouse: a folder of tables that outlives a run.

``root`` holds the raw tables, to which every run appends; the consumer's
checkpoint and the identities of loaded messages, by which it resumes; and the
station summary, whose versions each have a folder of their own. Readers of the
summary take the newest complete version, so it changes in one step.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators import aggregates as A
from dockstat.operators import quality as Q
from dockstat.operators.dimensions import build_dim_stations, current_stations, keep_latest_info
from dockstat.operators.facts import status_to_fact
from dockstat.operators.reports import layer_row_counts
from dockstat.plans.common import END_OF_DATA, FACT_SCHEMA, LIVE_CHECK_TIME, raw_info, raw_status, write_partitioned, write_whole
from dockstat.sources.tables import current_version, new_work_dir, publish_view, replace_table, table_path
from dockstat.streaming import ingest as SI
from dockstat.streaming.runner import batch_partition, read_stream, write_batch

SUMMARY, REPORTS = "agg_station_summary", "refresh_reports"
#: The batch of rows that a warehouse starts with; batches of the consumer count from 0.
FIRST_ROWS = -1


def found_warehouse(status: DataFrame, info: DataFrame, root: str, as_of) -> None:
    """Start a warehouse with given raw rows and their summary, unless ``root`` is one already.

    The summary is written last, so an interrupted start is repeated in full and
    replaces its own rows.
    """
    spark = status.sparkSession
    if current_version(spark, os.path.join(root, SUMMARY)):
        return
    for rows, table in ((status, "raw_station_status"), (info, "raw_station_info")):
        write_batch(batch_partition(rows, FIRST_ROWS), os.path.join(root, table), ["ingestion_date", "batch_id"], ["station_id", "ingestion_timestamp"])
    publish_summary(spark, root, as_of)


def publish_summary(spark: SparkSession, root: str, as_of) -> None:
    """Replace the station summary by one of all raw rows."""
    fact = status_to_fact(SI.read_loaded(spark, root, "raw_station_status"))
    names = keep_latest_info(SI.read_loaded(spark, root, "raw_station_info"))
    replace_table(A.station_summary(fact, names, as_of), os.path.join(root, SUMMARY), ["station_id"])


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The published station summary."""
    return spark.read.parquet(current_version(spark, os.path.join(root, SUMMARY))).select(*A.SUMMARY_COLUMNS)


def refresh_summary(messages_stream: DataFrame, root: str, as_of, min_stations: int) -> DataFrame:
    """Load waiting messages, check the raw rows, and publish a new summary if no check failed.

    All checks are reported before that decision, and the row counts of all layers
    after it; both are appended to ``root/refresh_reports``. Loaded rows stay even
    if a check fails; the old summary then stays in place. Returns the report.
    """
    spark = messages_stream.sparkSession
    SI.start_message_ingest(messages_stream, root, os.path.join(root, "_checkpoint"))
    raw = SI.read_loaded(spark, root, "raw_station_status")
    fact = status_to_fact(raw)
    checks = Q.check_freshness(raw, as_of).unionByName(Q.check_station_coverage(raw, min_stations)).unionByName(Q.check_fact_populated(fact)).collect()
    try:
        Q.enforce(checks)
        publish_summary(spark, root, as_of)
        outcome = "summary replaced"
    except Q.QualityGateError as failure:
        outcome = str(failure)
    hours = fact.select("station_id", F.floor(F.unix_seconds("measurement_time") / 3600)).distinct()
    layers = {"raw_station_status": raw, "fact_station_availability": fact, "agg_hourly_stats": hours, SUMMARY: read_summary(spark, root)}
    steps = [(f"check_{c['check']}", "passed" if c["passed"] else "failed", c["observed"]) for c in checks]
    steps += [("summary", outcome, None), *((f"rows_{r['table_name']}", "counted", r["row_count"]) for r in layer_row_counts(layers).collect())]
    report = spark.createDataFrame(steps, "step string, outcome string, value long").withColumn("as_of", F.lit(str(as_of)))
    report.coalesce(1).write.mode("append").parquet(os.path.join(root, REPORTS))
    return report


def refresh_summary_from_messages_job(spark: SparkSession, data_dir: str, root: str | None = None, as_of=LIVE_CHECK_TIME, min_stations: int = 10) -> DataFrame:
    """Scheduled refresh of a warehouse from the message log; returns the published summary.

    Without ``root``, or if that folder is empty, a new warehouse starts with the
    raw tables of ``data_dir``. Running again loads only messages that came since.
    """
    root = root or new_work_dir(spark, "warehouse")
    found_warehouse(raw_status(spark, data_dir), raw_info(spark, data_dir), root, as_of)
    refresh_summary(read_stream(spark, data_dir, "feed_messages"), root, as_of, min_stations)
    return read_summary(spark, root)


def stream_messages_to_hourly_job(spark: SparkSession, data_dir: str, root: str | None = None, as_of=END_OF_DATA, max_files_per_trigger: int | None = None) -> DataFrame:
    """The continuous chain from messages to hourly statistics, run until no message waits; returns the hourly table."""
    root = root or new_work_dir(spark, "chain")
    SI.start_warehouse_stream(read_stream(spark, data_dir, "feed_messages", max_files_per_trigger), root, os.path.join(root, "_checkpoint"), as_of)
    return SI.read_hourly(spark, root)


#: Debug views over the raw status table.
DEBUG_VIEWS = {
    "v_raw_status_count_by_day": """
        SELECT date_from_unix_date(CAST(floor(ingestion_timestamp / 86400) AS INT)) AS date,
               count(*) AS nb_lignes, count(DISTINCT station_id) AS nb_stations_distinctes
        FROM {raw} GROUP BY 1 ORDER BY 1 DESC""",
    "v_raw_status_latest": """
        SELECT station_id, max(ingestion_timestamp) AS derniere_mise_a_jour,
               timestamp_seconds(max(ingestion_timestamp)) AS derniere_mise_a_jour_readable
        FROM {raw} GROUP BY station_id""",
}


def publish_sql_tables_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, database: str = "default") -> DataFrame:
    """Build and store the derived tables, and make all tables readable in SQL under their names.

    Each name changes to its new version in one step, after all are stored.
    Returns every name with its columns and the distinct stations that SQL finds.
    """
    raw, info = raw_status(spark, data_dir), raw_info(spark, data_dir)
    paths = {name: (table_path(spark, data_dir, name), df.columns) for name, df in (("raw_station_status", raw), ("raw_station_info", info))}
    by_time = ["station_id", "measurement_time"]
    path, fact = write_partitioned(spark, status_to_fact(raw), "fact_station_availability", "measurement_date", by_time, FACT_SCHEMA)
    paths["fact_station_availability"] = path, fact.columns
    path, dim = write_whole(spark, build_dim_stations(info, built_at=as_of), "dim_stations", ["station_id", "valid_from"])
    paths["dim_stations"] = path, dim.columns
    for name, rows in (("agg_hourly_stats", A.hourly_stats(fact, as_of)), ("agg_daily_stats", A.daily_stats(fact, as_of=as_of))):
        path, stored = write_partitioned(spark, rows, name, "date", ["station_id"])
        paths[name] = path, stored.columns
    path, summary = write_whole(spark, A.station_summary(fact, current_stations(dim), as_of), SUMMARY, ["station_id"])
    paths[SUMMARY] = path, summary.columns
    for name, (path, columns) in paths.items():
        publish_view(spark, name, path, columns, database)
    for name, query in DEBUG_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(raw=f'{database}.raw_station_status')}")
    found = []
    for name in (*paths, *DEBUG_VIEWS):
        columns = spark.table(f"{database}.{name}").columns
        stations = F.count_distinct("station_id") if "station_id" in columns else F.lit(None).cast("long")
        counted = spark.table(f"{database}.{name}").agg(stations.alias("stations"))
        found.append(counted.select(F.lit(name).alias("table_name"), F.array(*map(F.lit, columns)).alias("column_names"), "stations"))
    return reduce(DataFrame.unionByName, found)
