"""Reading and writing the stored tables.

A data folder holds one Parquet table per name (a file or a folder of
files). Writes go to partitioned Parquet: append for the raw and fact
layers, whole replacement for the summary, and partition-level replacement
for rebuilt dates. Jobs that need scratch space take it from the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockstat import schemas


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``NAME.parquet`` if present, else ``NAME``; each a file or a folder."""
    for candidate in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        if path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"no table {name} in {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (column pruning and filter pushdown apply)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def register_tables(spark: SparkSession, root: str, names=None) -> list[str]:
    """Declare the tables of a data folder as temporary views, so SQL can scan them.

    Idempotent: re-registering replaces the views. Returns the names registered.
    """
    done = []
    for name in names or schemas.TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
        done.append(name)
    if "raw_station_status" in done:
        # The two debug views over raw status: rows and stations per day, latest ingestion per station.
        spark.sql(
            "CREATE OR REPLACE TEMP VIEW v_status_count_by_day AS "
            "SELECT date_from_unix_date(CAST(floor(ingestion_timestamp / 86400) AS INT)) AS date, "
            "count(*) AS nb_lignes, count(DISTINCT station_id) AS nb_stations_distinctes "
            "FROM raw_station_status GROUP BY 1 ORDER BY 1 DESC"
        )
        spark.sql(
            "CREATE OR REPLACE TEMP VIEW v_latest_ingestion AS "
            "SELECT station_id, max(ingestion_timestamp) AS derniere_mise_a_jour, "
            "timestamp_seconds(max(ingestion_timestamp)) AS derniere_mise_a_jour_readable "
            "FROM raw_station_status GROUP BY station_id"
        )
        done += ["v_status_count_by_day", "v_latest_ingestion"]
    return done


def publish_view(spark: SparkSession, name: str, path: str, columns: list[str], database: str = "default") -> None:
    """Make a stored table readable in SQL as ``database.name``, in any session that shares the catalog.

    Publishing again points the name to another version in one step, so it can
    be read all the time.
    """
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {listed} FROM parquet.`{path}`")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names; storage errors are raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a file rather than a folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile()


def work_root(spark: SparkSession) -> str:
    """The shared scratch folder of the cluster (``spark.checkpoint.dir``).

    When the session names none, one is set under the SQL warehouse folder,
    which a cluster shares among its executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_dockstat_work"
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared scratch folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark))


def append_table(df: DataFrame, path: str, partition_col: str, sort_cols: list[str]) -> None:
    """Append rows to a table partitioned by a date column, clustered by ``sort_cols``.

    Rows are rebalanced on the partition column: adaptive execution splits a
    date holding too many rows into advisory-sized tasks and merges small
    ones, so files come out evenly sized however skewed the dates are. Each
    task sorts its rows so Parquet min/max statistics prune scans on station
    and time.
    """
    (
        df.hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, *sort_cols)
        .write.mode("append")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str, sort_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay untouched.

    Rows are rebalanced and sorted as in :func:`append_table`.
    """
    (
        df.hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, *sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def clear_partition(spark: SparkSession, path: str, partition_col: str, day: int) -> None:
    """Leave a date partition of a table without rows, if it exists; ``day`` counts from 1970.

    :func:`replace_partitions` can't do that, as it replaces only dates that have rows.
    """
    folder = f"{path.rstrip('/')}/{partition_col}={date(1970, 1, 1) + timedelta(day)}"
    if path_exists(spark, folder):
        stored = spark.read.parquet(folder)
        spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(folder)


def drop_partitions(spark: SparkSession, path: str, partition_col: str, values) -> list[str]:
    """Delete the folders ``path/partition_col=value`` of a partitioned table; return those removed.

    Only for tables a job wrote itself in the same run: the library never
    deletes folders it was handed. Uses the Hadoop file system of ``path``,
    so it works on any cluster storage.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = []
    for v in values:
        target = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{partition_col}={v}")
        fs = target.getFileSystem(conf)
        if fs.exists(target) and fs.delete(target, True):
            removed.append(str(v))
    return removed


def replace_table(df: DataFrame, path: str, sort_cols: list[str] | None = None) -> str:
    """Replace a whole table by a new version in its own folder under ``path``; return that folder.

    :func:`current_version` finds the newest complete version, so readers
    keep the old one until the new one is written, and for good if the write
    fails. Old versions are left to the storage's own retention.
    """
    version = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.parquet(version)
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a table that :func:`replace_table` writes, or None."""
    if not path_exists(spark, path):
        return None
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    folders = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    versions = sorted((f.getPath().toString() for f in folders if f.getPath().getName().startswith("version-")), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{v}/_SUCCESS")), None)
