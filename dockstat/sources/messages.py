"""Keyed broker messages: encoding, decoding, routing and loading into raw rows.

The message frame is ``(topic, partition, offset, key, value, timestamp)``,
the broker's own. Values are UTF-8 JSON objects of one station each. A
message is identified by ``(topic, partition, offset)``; redelivered copies
carry the same identity and are dropped with one map-side reduced
aggregate (batch) or a watermarked state store (streaming).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import schemas

from dockstat.functions import columns as C
from dockstat.functions.timeutil import utc_date
from dockstat.sources.tables import path_exists

STATUS_TOPIC = "station_status"
INFO_TOPIC = "station_information"
LOADED_TOPICS = (STATUS_TOPIC, INFO_TOPIC)
MESSAGE_ID = ["topic", "partition", "offset"]

STATUS_VALUE = (
    "struct<station_id:string, num_bikes_available:string, num_bikes_available_types:string, "
    "num_docks_available:string, is_installed:string, is_returning:string, is_renting:string, "
    "last_reported:string, ingestion_timestamp:string, api_last_updated:string>"
)
INFO_VALUE = (
    "struct<station_id:string, stationCode:string, name:string, lat:string, lon:string, capacity:string, "
    "rental_methods:string, ingestion_timestamp:string, api_last_updated:string>"
)


def _next_offset(spark: SparkSession, path: str) -> int:
    """One more than the largest offset in a message folder; 0 for a new one."""
    if not path_exists(spark, path):
        return 0
    last = spark.read.schema(schemas.FEED_MESSAGES).parquet(path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def write_messages(
    messages: DataFrame,
    path: str | None = None,
    kafka_servers: str | None = None,
    options: dict | None = None,
    partitions: int = 3,
) -> None:
    """Publish ``(topic, key, value)`` messages to a broker, or to a folder in the message schema.

    With ``kafka_servers`` the rows go to the Kafka sink (each row's
    ``topic`` column picks its topic; the broker's partitioner hashes the
    key, so one station keeps one partition); producer settings such as
    ``kafka.acks=all`` pass through ``options``. Otherwise each message gets
    the ``partition`` its key hashes to (one of ``partitions``), an
    ``offset`` above all that the folder holds, and the time of writing, and
    the folder is partitioned by topic and partition. Writes are rebalanced,
    so a busy station's partition is split over several files rather than
    one task, and files are sorted by key. Offsets are unique, with gaps;
    only one writer may append to a folder at a time.
    """
    if kafka_servers:
        writer = messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    keyed = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(int(partitions))).cast("int"))
    (
        keyed.hint("rebalance", "topic", "partition")
        .sortWithinPartitions("topic", "partition", "key")
        .withColumn("offset", F.monotonically_increasing_id() + F.lit(_next_offset(messages.sparkSession, path)))
        .withColumn("timestamp", F.current_timestamp())
        .write.mode("append")
        .partitionBy("topic", "partition")
        .parquet(path)
    )


def read_messages(spark: SparkSession, source: str, topics=LOADED_TOPICS, streaming: bool = True, kafka_servers: str | None = None, options: dict | None = None) -> DataFrame:
    """Read broker messages from the earliest offset, or a folder in the message schema.

    Returns the broker frame ``topic, partition, offset, key, value, timestamp``.
    """
    reader = spark.readStream if streaming else spark.read
    if kafka_servers:
        r = (
            reader.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
        )
        for k, v in (options or {}).items():
            r = r.option(k, v)
        return r.load().select(*[c for c in schemas.FEED_MESSAGES.fieldNames()])
    return reader.schema(schemas.FEED_MESSAGES).parquet(source)


def _json_fragment(text: Column) -> Column:
    """``text`` itself when it is one JSON value, else ``text`` as a JSON string."""
    quoted = F.regexp_extract(F.to_json(F.struct(text.alias("x"))), '^\\{"x":(.*)\\}$', 1)
    return F.when(C.is_json_value(text), text).otherwise(quoted)


def encode_messages(rows: DataFrame, topic: str, fields: list[str], list_fields=()) -> DataFrame:
    """Turn raw rows into keyed messages: key = UTF-8 station id, value = UTF-8 JSON of ``fields``.

    Fields in ``list_fields`` hold JSON list text (as the raw tables store
    it) and are embedded in the value as JSON lists, not as strings.
    """
    plain = [F.col(f) for f in fields if f not in list_fields]
    value = F.to_json(F.struct(*plain))
    for f in list_fields:
        # Drop the closing brace, append the field with its JSON text, close again.
        value = F.concat(
            F.left(value, F.length(value) - 1),
            F.lit(f',"{f}":'),
            _json_fragment(F.coalesce(F.col(f), F.lit("[]"))),
            F.lit("}"),
        )
    return rows.select(
        F.lit(topic).alias("topic"),
        F.col("station_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def message_text(messages: DataFrame) -> DataFrame:
    """Add ``_text`` (the value as a string) and, unless it is there, ``_decoded`` (valid UTF-8 holding one JSON object)."""
    text = F.col("value").cast("string")
    if "_decoded" in messages.columns:
        return messages.withColumn("_text", text)
    return messages.withColumn("_text", text).withColumn(
        "_decoded", F.coalesce(F.is_valid_utf8(text) & C.is_json_object(text), F.lit(False))
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; redelivered copies are identical rows."""
    return messages.dropDuplicates(MESSAGE_ID)


def decode_route_counts(messages: DataFrame) -> DataFrame:
    """Per topic: distinct messages, how many decode, how many are malformed, and whether loaded."""
    # Decoded before the shuffle, which then carries ids and a flag instead of payloads.
    m = distinct_messages(message_text(messages).select(*MESSAGE_ID, "_decoded"))
    counts = m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("_decoded"), F.lit(1))).alias("decoded")
    )
    return counts.select(
        "topic", "messages", "decoded", (F.col("messages") - F.col("decoded")).alias("malformed"),
        F.col("topic").isin(*LOADED_TOPICS).alias("routed"),
    )


def _message_seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("long")


def _int_text(text: Column) -> Column:
    return F.when(F.trim(text).rlike("^-?[0-9]+$"), F.trim(text).try_cast("long"))


def quarantine(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` whose value is not a UTF-8 JSON object, with the reason."""
    m = message_text(messages.filter(F.col("topic") == topic))
    bad = m.filter(~F.col("_decoded"))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.is_valid_utf8(F.col("_text")), "not_utf8")
        .otherwise("not_json_object")
    )
    return bad.select("topic", "partition", "offset", "timestamp", reason.alias("reason"), "value")


def _decoded(messages: DataFrame, topic: str, schema: str) -> DataFrame:
    m = message_text(messages.filter(F.col("topic") == topic)).filter(F.col("_decoded"))
    v = m.withColumn("_v", F.from_json("_text", schema))
    return v.filter(F.col("_v.station_id").isNotNull() & (F.col("_v.station_id") != ""))


def to_raw_status(messages: DataFrame, keep=()) -> DataFrame:
    """Raw status rows from status-topic messages (already de-duplicated by message identity).

    Missing or NULL fields take defaults: counts and flags 0, types ``'[]'``,
    ``last_reported`` and ``api_last_updated`` 0, ``ingestion_timestamp`` the
    message time in whole seconds. A types list becomes JSON text; a types
    string passes unchanged. Message columns in ``keep`` come last.
    """
    v = _decoded(messages, STATUS_TOPIC, STATUS_VALUE)
    ingest = F.coalesce(_int_text(F.col("_v.ingestion_timestamp")), _message_seconds(F.col("timestamp")))
    return v.select(
        F.col("_v.station_id").alias("station_id"),
        C.json_count(F.col("_v.num_bikes_available")).alias("num_bikes_available"),
        F.coalesce(F.col("_v.num_bikes_available_types"), F.lit("[]")).alias("num_bikes_available_types"),
        C.json_count(F.col("_v.num_docks_available")).alias("num_docks_available"),
        C.json_flag(F.col("_v.is_installed")).alias("is_installed"),
        C.json_flag(F.col("_v.is_returning")).alias("is_returning"),
        C.json_flag(F.col("_v.is_renting")).alias("is_renting"),
        F.coalesce(_int_text(F.col("_v.last_reported")), F.lit(0).cast("long")).alias("last_reported"),
        ingest.alias("ingestion_timestamp"),
        F.coalesce(_int_text(F.col("_v.api_last_updated")), F.lit(0).cast("long")).alias("api_last_updated"),
        utc_date(ingest).alias("ingestion_date"),
        F.lit("").alias("raw_message"),
        *keep,
    )


def to_raw_info(messages: DataFrame) -> DataFrame:
    """Raw information rows from information-topic messages (already de-duplicated).

    Defaults: text ``''``, coordinates 0.0, capacity 0, methods ``'[]'``,
    ``api_last_updated`` 0, ``ingestion_timestamp`` the message time.
    """
    v = _decoded(messages, INFO_TOPIC, INFO_VALUE)
    ingest = F.coalesce(_int_text(F.col("_v.ingestion_timestamp")), _message_seconds(F.col("timestamp")))
    return v.select(
        F.col("_v.station_id").alias("station_id"),
        F.coalesce(F.col("_v.stationCode"), F.lit("")).alias("stationCode"),
        F.coalesce(F.col("_v.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("_v.lat").try_cast("double"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("_v.lon").try_cast("double"), F.lit(0.0)).alias("lon"),
        C.json_count(F.col("_v.capacity")).alias("capacity"),
        F.coalesce(F.col("_v.rental_methods"), F.lit("[]")).alias("rental_methods"),
        ingest.alias("ingestion_timestamp"),
        F.coalesce(_int_text(F.col("_v.api_last_updated")), F.lit(0).cast("long")).alias("api_last_updated"),
        utc_date(ingest).alias("ingestion_date"),
        F.lit("").alias("raw_message"),
    )


def null_count_messages(messages: DataFrame) -> DataFrame:
    """Status messages that decode, with flags for a missing or JSON-null bike or dock count."""
    m = message_text(messages.filter(F.col("topic") == STATUS_TOPIC)).filter(F.col("_decoded"))
    return m.select(
        "timestamp",
        F.get_json_object("_text", "$.num_bikes_available").isNull().alias("null_bikes"),
        F.get_json_object("_text", "$.num_docks_available").isNull().alias("null_docks"),
    )
