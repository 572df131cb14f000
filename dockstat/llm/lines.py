"""Removal of lines that many documents repeat.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Key hashes are range-partitioned and sorted by document and position within a
partition, so one pass in that order meets the document that keeps a line
first and then those that lose it. The result of the pass is a compressed
bitmap per document, not text: the ends of alternating runs of kept and
dropped lines. Texts are read again only where lines are cut out.

A key that holds a large share of all lines would fill one partition. Such
keys are found in a fixed-size sample of the hashes, which decides nothing
else, and settled from an aggregate over all of their lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockstat.llm.components import kept
from dockstat.sources.tables import read_table

SPACES = " \t\n\v\f\r"
MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3
#: Hashes sampled, and the number of them at which a key counts as frequent. There can be 4096 such keys at most.
SAMPLE_ROWS, FREQUENT_ROWS = 1 << 18, 1 << 6


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Bitmap of kept lines as the ends of its runs: kept, dropped, kept, ... and kept at last.

    ``dropped`` is the sorted array of dropped line numbers, from zero.
    """

    def runs(d: Column) -> Column:
        starts = F.filter(d, lambda p, i: F.coalesce(F.get(d, i - 1) != p - 1, F.lit(True)))
        ends = F.filter(d, lambda p, i: F.coalesce(F.get(d, i + 1) != p + 1, F.lit(True)))
        return F.concat(F.flatten(F.zip_with(starts, ends, lambda s, e: F.array(s, e + 1))), F.array(n_lines))

    return F.get(F.transform(F.array(dropped), runs), F.lit(0))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_KEY_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Bitmaps ``(id_col, keep_runs)`` of the documents that lose lines; see :func:`keep_runs`.

    A line key of ``min_length`` characters or more that is in ``min_documents``
    or more documents stays in the one with the largest id alone. Rows that
    share an id count as one document and must have one text; rows without an
    id keep all their lines.
    """
    line = F.posexplode(text_lines(F.col(text_col))).alias("position", "line")
    hashes = kept(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.size(text_lines(F.col(text_col))).alias("n_lines"), line)
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= min_length)
        .select("id", "n_lines", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    )
    key = ["hash", "check"]
    share = min(1.0, SAMPLE_ROWS / max(1, hashes.count()))
    frequent = hashes.sample(share, seed=1).groupBy(key).count().where(F.col("count") >= FREQUENT_ROWS).select(key)
    frequent = kept(
        hashes.join(F.broadcast(frequent), key)
        .groupBy(key)
        .agg(F.max("id").alias("keeper"), F.approx_count_distinct("id").alias("documents"))
        .where(F.col("documents") >= 2 * min_documents + 8)
        .drop("documents")
    )
    settled = hashes.join(F.broadcast(frequent), key).where("id < keeper").select("id", "n_lines", "position")
    in_order = Window.partitionBy(key).orderBy(F.desc("id"))
    passed = (
        hashes.join(F.broadcast(frequent), key, "left_anti")
        .repartitionByRange("hash")
        .withColumn("nth", F.dense_rank().over(in_order))
        .withColumn("documents", F.max("nth").over(Window.partitionBy(key)))
        .where((F.col("nth") > 1) & (F.col("documents") >= min_documents))
        .select("id", "n_lines", "position")
    )
    return (
        passed.union(settled)
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"), F.max("n_lines").alias("n_lines"))
        .select(F.col("id").alias(id_col), keep_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"))
    )


def kept_text(text: Column, runs: Column) -> Column:
    """The text without its dropped lines; a null bitmap keeps the text as it is."""

    def cut(lines: Column) -> Column:
        parts = F.transform(runs, lambda end, i: F.when(i % 2 == 0, F.slice(lines, start(i) + 1, end - start(i))).otherwise(F.array()))
        return F.array_join(F.flatten(parts), "\n")

    def start(i: Column) -> Column:
        return F.coalesce(F.get(runs, i - 1), F.lit(0))

    return F.when(runs.isNull(), text).otherwise(F.get(F.transform(F.array(text_lines(text)), cut), F.lit(0)))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut out of their texts; other columns, whatever their names, and rows stay."""
    bitmaps = repeated_lines(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.col("keep_runs").alias("runs"))
    joined = docs.select(F.struct("*").alias("row")).join(bitmaps, F.col(f"row.{id_col}") == F.col("id"), "left")
    text = kept_text(F.col(f"row.{text_col}"), F.col("runs")).alias(text_col)
    return joined.select(*(text if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of what is left, of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lengths = F.transform("keep_runs", lambda end, i: F.when(i % 2 == 1, end - F.get("keep_runs", i - 1)).otherwise(0))
    dropped = F.aggregate(lengths, F.lit(0), lambda a, b: a + b)
    return docs.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id",
        F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(kept_text(F.col("text"), F.col("keep_runs")), F.lit("")), 256).alias("kept_sha256"),
    )
