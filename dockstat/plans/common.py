"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstat import schemas
from dockstat.operators.dimensions import build_dim_stations
from dockstat.operators.facts import status_to_fact
from dockstat.sources.tables import append_table, new_work_dir, read_table, replace_table

# Reporting instants used when a job is given none: the end of the loaded
# week for table rebuilds, and an evening inside it for live checks.
END_OF_DATA = "2024-03-11 00:00:00"
LIVE_CHECK_TIME = "2024-03-10 18:00:00"
GAUGE_TIME = "2024-03-10 23:59:00"
RETENTION_TIME = "2024-09-05 00:00:00"


def raw_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw status table of a data folder."""
    return read_table(spark, data_dir, "raw_station_status")


def raw_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw station information table of a data folder."""
    return read_table(spark, data_dir, "raw_station_info")


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability facts derived from the raw status table (lazy; no write)."""
    return status_to_fact(raw_status(spark, data_dir))


def dimension(spark: SparkSession, data_dir: str, built_at=END_OF_DATA) -> DataFrame:
    """The type 2 station dimension built from the raw information table (lazy)."""
    return build_dim_stations(raw_info(spark, data_dir), built_at=built_at)


def write_partitioned(spark: SparkSession, df: DataFrame, label: str, partition_col: str, sort_cols, schema=None) -> tuple[str, DataFrame]:
    """Append ``df`` to a fresh table folder partitioned by ``partition_col`` and read it back."""
    path = new_work_dir(spark, label)
    append_table(df, path, partition_col, list(sort_cols))
    return path, read_back(spark, path, df.columns, schema or df.schema)


def write_whole(spark: SparkSession, df: DataFrame, label: str, sort_cols=None, schema=None, root: str | None = None) -> tuple[str, DataFrame]:
    """Replace the table ``label`` under ``root`` as a whole, or write it to a fresh folder, and read it back."""
    path = replace_table(df, f"{root}/{label}" if root else new_work_dir(spark, label), list(sort_cols) if sort_cols else None)
    return path, read_back(spark, path, df.columns, schema or df.schema)


def read_back(spark: SparkSession, path: str, columns, schema=None) -> DataFrame:
    """Read a table a job wrote, with its schema, in the job's column order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*columns)


FACT_SCHEMA = schemas.FACT_STATION_AVAILABILITY
