"""Landed feed documents: validation, health and explosion into raw rows.

A landed document is one row ``(url, http_status, fetched_at, body)``; a
bare JSON file can be read into that shape with :func:`read_feed_files`.
Documents are validated once, and accepted ones are exploded into one raw
row per station entry, with the feed's defaults and ingestion stamps. All
parsing is Spark's JSON reader, so a document never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions import columns as C
from dockstat.functions.timeutil import utc_date

# JSON fields of one status entry and one information entry, read as text
# so numbers, booleans and lists all arrive intact and are converted here.
STATUS_ENTRY = (
    "struct<station_id:string, num_bikes_available:string, num_bikes_available_types:string, "
    "num_docks_available:string, is_installed:string, is_returning:string, is_renting:string, "
    "last_reported:string>"
)
INFO_ENTRY = (
    "struct<station_id:string, stationCode:string, name:string, lat:string, lon:string, "
    "capacity:string, rental_methods:string>"
)


def read_feed_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read bare feed JSON files (one document per file) as landed documents with status 200.

    ``url`` is the file path and ``fetched_at`` its modification time.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.option("wholetext", "true").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("url"),
        F.lit(200).alias("http_status"),
        F.unix_seconds(F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_feed_archive(spark: SparkSession, path: str, time_pattern: str = r"fetched_at=([0-9]+)") -> DataFrame:
    """Read an archive of bare feed documents, one per file, as landed documents with status 200.

    ``url`` is the file's path, which holds ``station_status`` or
    ``station_information``, and ``fetched_at`` the seconds that ``time_pattern``
    finds in it. Files may lie in any folders below ``path``.
    """
    raw = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
    url = F.col("_metadata.file_path")
    return raw.select(
        url.alias("url"), F.lit(200).alias("http_status"),
        F.regexp_extract(url, time_pattern, 1).try_cast("long").alias("fetched_at"), F.col("value").alias("body"),
    )


def _integer_text(text: Column) -> Column:
    """A JSON number given as text, as bigint when it is a whole number."""
    return F.when(F.trim(text).rlike("^-?[0-9]+$"), F.trim(text).try_cast("long"))


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """Add the parsed parts of each document: ``_top`` with ``last_updated`` and ``data``, and ``_stations``.

    ``data`` is NULL unless it is an object, and ``_stations`` unless it is an array.
    """
    top = F.from_json(F.col("body"), "struct<last_updated:string, data:struct<stations:array<string>>>", C.STRICT_JSON)
    return snapshots.withColumn("_top", top).withColumn("_stations", F.col("_top.data.stations"))


def feed_kind(url: Column) -> Column:
    """Which feed a document belongs to: ``status`` or ``information``."""
    return F.when(url.contains("station_status"), "status").otherwise("information")


def validate_feed(snapshots: DataFrame) -> DataFrame:
    """Classify every document as accepted or rejected, with the first reason that applies.

    Reasons, in order: ``transport_error`` (no HTTP status), ``http_status``
    (not 200), ``bad_json`` (the body is not one JSON object), ``no_data``
    (no ``data`` object) and ``no_stations`` (no ``data.stations`` array).
    An empty station list is accepted. Adds ``kind``, ``accepted``,
    ``reject_reason``, ``station_count``, ``last_updated`` and keeps the
    parsed station entries in ``_stations`` for the explode steps.
    """
    p = parse_documents(snapshots)
    reason = (
        F.when(F.col("http_status").isNull(), "transport_error")
        .when(F.col("http_status") != 200, "http_status")
        .when(~C.is_json_object(F.col("body")), "bad_json")
        .when(F.col("_top.data").isNull(), "no_data")
        .when(F.col("_stations").isNull(), "no_stations")
    )
    accepted = reason.isNull()
    return p.select(
        "url",
        feed_kind(F.col("url")).alias("kind"),
        "http_status",
        "fetched_at",
        accepted.alias("accepted"),
        reason.alias("reject_reason"),
        F.when(accepted, F.size("_stations")).otherwise(0).cast("int").alias("station_count"),
        F.when(accepted, _integer_text(F.col("_top.last_updated"))).alias("last_updated"),
        "_stations",
        "body",
    )


VALIDATION_COLUMNS = ["url", "kind", "http_status", "fetched_at", "accepted", "reject_reason", "station_count", "last_updated"]


def feed_health(snapshots: DataFrame) -> DataFrame:
    """Looser health of each fetch: HTTP 200 and a body that parses as any JSON value.

    ``station_count`` is the length of ``data.stations`` when healthy and an
    array there, else 0.
    """
    p = parse_documents(snapshots)
    healthy = (F.col("http_status") == 200) & C.is_json_value(F.col("body"))
    return p.select(
        "url",
        F.when(F.col("url").contains("status"), "station_status").otherwise("station_information").alias("endpoint"),
        "fetched_at",
        "http_status",
        F.coalesce(healthy, F.lit(False)).alias("healthy"),
        F.when(F.coalesce(healthy, F.lit(False)), F.coalesce(F.size("_stations"), F.lit(0)))
        .otherwise(0)
        .cast("int")
        .alias("station_count"),
    )


def _entries(validated: DataFrame, kind: str, entry_schema: str) -> DataFrame:
    docs = validated.filter(F.col("accepted") & (F.col("kind") == kind))
    return docs.select(
        "fetched_at", "last_updated", F.explode("_stations").alias("_entry")
    ).withColumn("_e", F.from_json("_entry", entry_schema))


def drop_missing_ids(df: DataFrame, id_col: str = "station_id") -> DataFrame:
    """Drop rows whose station id (declared as text, so numbers arrive as text) is missing, NULL or empty."""
    return df.filter(F.col(id_col).isNotNull() & (F.col(id_col) != ""))


def _present_id(df: DataFrame) -> DataFrame:
    return drop_missing_ids(df, "_e.station_id")


def explode_status_feed(validated: DataFrame) -> DataFrame:
    """One raw status row per station entry of the accepted status documents.

    Missing or NULL counts and flags become 0 (``true``/``false`` flags 1/0),
    the types list becomes JSON text (``'[]'`` when missing), ``last_reported``
    defaults to the document's ``last_updated``, and the row is stamped with
    the fetch time.
    """
    e = _present_id(_entries(validated, "status", STATUS_ENTRY))
    api = F.coalesce(F.col("last_updated"), F.col("fetched_at"))
    return e.select(
        F.col("_e.station_id").alias("station_id"),
        C.json_count(F.col("_e.num_bikes_available")).alias("num_bikes_available"),
        F.coalesce(F.col("_e.num_bikes_available_types"), F.lit("[]")).alias("num_bikes_available_types"),
        C.json_count(F.col("_e.num_docks_available")).alias("num_docks_available"),
        C.json_flag(F.col("_e.is_installed")).alias("is_installed"),
        C.json_flag(F.col("_e.is_returning")).alias("is_returning"),
        C.json_flag(F.col("_e.is_renting")).alias("is_renting"),
        F.coalesce(_integer_text(F.col("_e.last_reported")), F.col("last_updated")).alias("last_reported"),
        F.col("fetched_at").alias("ingestion_timestamp"),
        api.alias("api_last_updated"),
        utc_date(F.col("fetched_at")).alias("ingestion_date"),
        F.lit("").alias("raw_message"),
    )


def explode_info_feed(validated: DataFrame) -> DataFrame:
    """One raw information row per station entry of the accepted information documents.

    Defaults: text ``''``, coordinates 0.0, capacity 0, methods ``'[]'``;
    ``station_type`` is dropped and text is kept exactly.
    """
    e = _present_id(_entries(validated, "information", INFO_ENTRY))
    api = F.coalesce(F.col("last_updated"), F.col("fetched_at"))
    return e.select(
        F.col("_e.station_id").alias("station_id"),
        F.coalesce(F.col("_e.stationCode"), F.lit("")).alias("stationCode"),
        F.coalesce(F.col("_e.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("_e.lat").try_cast("double"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("_e.lon").try_cast("double"), F.lit(0.0)).alias("lon"),
        C.json_count(F.col("_e.capacity")).alias("capacity"),
        F.coalesce(F.col("_e.rental_methods"), F.lit("[]")).alias("rental_methods"),
        F.col("fetched_at").alias("ingestion_timestamp"),
        api.alias("api_last_updated"),
        utc_date(F.col("fetched_at")).alias("ingestion_date"),
        F.lit("").alias("raw_message"),
    )


def rejected_documents(validated: DataFrame) -> DataFrame:
    """Rejected documents with their reason, for the quarantine folder."""
    return validated.filter(~F.col("accepted")).select("url", "kind", "http_status", "fetched_at", "reject_reason", "body")
