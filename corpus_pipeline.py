"""From raw documents to token-ready training text, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what goes on:
documents in a known language; their lines, less those repeated all over the
corpus; one document of each near-duplicate group; all clean text, with poor
and toxic text up to their target weights; and at last the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm import bpe, language, lines, mixing, simhash
from dockstat.sources.tables import new_work_dir, read_table

#: Texts that reach neither limit are in none of the known languages. Of held-out texts in known ones, 99.8 % score more
#: than the first; sentences in five others got 0.34 to 0.51. Texts of a few words often score as little, but reach the second.
MIN_LANGUAGE_SCORE, MIN_FAMILIARITY = 0.55, 0.11
#: Shares of tokens by domain. Toxic text isn't wanted at all; its weight is what the classifier's doubts about ordinary text add up to.
TARGETS = {"clean": 0.938, "poor": 0.06, "toxic": 0.002}


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``number, text, row``: the documents with a number each, as ids may be repeated or null.

    They are stored with their numbers, as a second reading could number them
    otherwise.
    """
    path = new_work_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("number"), "text", F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of :func:`numbered` rows with their own columns."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language; give the others the predicted one where none is stated.

    Null texts and those without a letter go; ids don't matter.
    """
    found = language.identified(docs)
    good = (F.col("lang_pred") != language.UNKNOWN) & ((F.col("score") >= MIN_LANGUAGE_SCORE) | (F.col("familiarity") >= MIN_FAMILIARITY))
    return found.where(good).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many documents repeat, and drop documents of which nothing else is left.

    Every row is a document of its own, also if ids are repeated or null.
    """
    left = restored(lines.without_repeated_lines(numbered(spark, docs), "number"), docs.columns)
    left = left.where(F.length(F.btrim("text", F.lit(lines.SPACES))) > 0)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest id, null ids coming last."""
    rows = numbered(spark, docs)
    key = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("doc_id"), "number")
    firsts = simhash.near_duplicates(rows.select(key.alias("key"), "text"), "key").where("key <=> component_id").select("key.number")
    return restored(rows.join(firsts, "number", "left_semi"), docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take all clean text, and of poor and toxic text no more than the target weights allow.

    Rows with one id, or without any, stay or go together.
    """
    mix = mixing.mixed(docs, mixing.domain_labels(read_table(spark, data_dir, "labels")), TARGETS, whole="clean").where("copies > 0")
    return docs.join(mix.select(F.col("doc_id").alias("_taken")), docs["doc_id"].eqNullSafe(F.col("_taken")), "left_semi")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_dedup", one_of_each_group),
    ("mixing", target_mix),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
