"""Mixing documents to target weights of soft domains.

A text rarely belongs to one domain alone. A naive Bayes classifier, fitted to
a table of labelled documents, gives each document a probability for every
domain. A document then counts towards all domains, by its tokens times these
probabilities. Least squares finds a rate for every document, the expected
number of times it is taken, such that the domains' expected tokens meet their
targets. Projected gradient steps need only the totals per domain, so each is
one aggregate over a narrow table, and the rates stay a column of it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm.components import kept
from dockstat.sources.tables import read_table

WORD_BREAK = r"[\s.,]+"
#: Labelled documents that the classifier is fitted to, at most, and words that it keeps.
FIT_DOCUMENTS, FIT_WORDS = 20_000, 4096
#: Documents that must hold a word; how many times as common it must be in some domain as in the others, and by how many standard deviations.
MIN_HOLDERS, MIN_LIFT, MIN_DEVIATION = 5, 3.0, 5.0
STEPS, TOLERANCE = 60, 1e-4
#: Shares of tokens by domain.
TARGETS = {"clean": 0.92, "poor": 0.06, "toxic": 0.02}


def distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK, -1))


def domain_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` from a table of quality and toxicity labels; rows without either are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id IS NOT NULL AND domain IS NOT NULL")


def word_weights(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Log odds ``w_<domain>`` of telling words, at most ``FIT_WORDS``, and each domain's score for a text without any.

    Words that are only a little more common in one domain are left out: long
    texts have so many of them that they would outweigh all else.

    Every label is used as far as ``FIT_DOCUMENTS`` allows, else a share of
    them by hash of the id.
    """
    total = labelled.count()
    used = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1.0, 0.95 * FIT_DOCUMENTS / max(total, 1))))
    chosen = kept(labelled.where(used).dropDuplicates(["doc_id"]))
    texts = docs.join(F.broadcast(chosen), "doc_id").select("domain", distinct_words(F.col("text")).alias("words"))
    sizes = {row["domain"]: row["count"] for row in chosen.groupBy("domain").count().collect()}
    n = {d: sizes.get(d, 0) for d in domains}
    everything = max(1, sum(n.values()))
    counts = texts.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("holders"), *(F.count_if(F.col("domain") == d).alias(d) for d in domains)
    )
    expected = {d: F.col("holders") * (n[d] / everything) for d in domains}
    deviation = F.greatest(*(F.abs(F.col(d) - expected[d]) / F.sqrt(expected[d] + 1) for d in domains))
    elsewhere = {d: (F.col("holders") - F.col(d) + 0.5) / (everything - n[d] + 1) for d in domains}
    lift = F.greatest(*((F.col(d) + 0.5) / (n[d] + 1) / elsewhere[d] for d in domains))
    share = {d: (F.col(d) + 0.5) / (n[d] + 1) for d in domains}
    telling = kept(
        counts.where((F.col("holders") >= MIN_HOLDERS) & (lift >= MIN_LIFT) & (deviation >= MIN_DEVIATION) & (F.col("word") != ""))
        .orderBy(deviation.desc(), "word")
        .limit(FIT_WORDS)
        .select("word", *(F.log(share[d] / (1 - share[d])).alias(f"w_{d}") for d in domains), *(F.log(1 - share[d]).alias(f"without_{d}") for d in domains))
    )
    without = telling.agg(*(F.sum(f"without_{d}").alias(d) for d in domains)).first()
    scores = {d: (without[d] or 0.0) + math.log((n[d] + 1) / (everything + len(domains))) for d in domains}
    return telling.select("word", *(f"w_{d}" for d in domains)), scores


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the probability ``p_<domain>`` of each domain."""
    telling, without = word_weights(docs, labelled, domains)
    found = (
        docs.select("doc_id", F.explode(distinct_words(F.col("text"))).alias("word"))
        .join(F.broadcast(telling), "word")
        .groupBy("doc_id")
        .agg(*(F.sum(f"w_{d}").alias(f"w_{d}") for d in domains))
        .withColumnRenamed("doc_id", "id")
    )
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    sizes = docs.select("doc_id", words.alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n_tokens"))
    score = {d: F.coalesce(f"w_{d}", F.lit(0.0)) + F.lit(without[d]) for d in domains}
    top = F.greatest(*score.values()) if len(domains) > 1 else score[domains[0]]
    parts = {d: F.exp(s - top) for d, s in score.items()}
    whole = reduce(lambda a, b: a + b, parts.values())
    return sizes.join(found, sizes["doc_id"].eqNullSafe(found["id"]), "left").select(
        "doc_id", "n_tokens", *((p / whole).alias(f"p_{d}") for d, p in parts.items())
    )


def fitted_rate(rows: DataFrame, targets: dict[str, float], max_rate: float, whole: str | None = None) -> Column:
    """Rate of each row, as an expression over its ``p_`` columns.

    Rates start at ``max_rate``, and stay there if all documents have the same
    probabilities, as no choice among them changes the mix. The corpus is to be
    as large as the scarcest domain allows at that rate. Errors are taken
    relative to all tokens, and steps in proportion to a document's share in a
    domain, not to its length.

    With ``whole``, all of that domain sets the size instead. The other targets
    are upper limits, and only documents with more of a domain than its target
    are taken less often for it.
    """
    tokens = F.col("n_tokens")
    names = list(targets)
    spread = F.greatest(F.lit(0.0), *(F.max(f"p_{d}") - F.min(f"p_{d}") for d in names)).alias("spread")
    moments = rows.where("n_tokens > 0").agg(F.sum(tokens).alias("all"), spread, *(F.sum(tokens * F.col(f"p_{d}")).alias(d) for d in names)).first()
    everything = moments["all"] or 0
    rate: Column = F.lit(float(max_rate))
    if not everything or moments["spread"] < TOLERANCE:
        return rate
    wanted = {d: w / sum(targets.values()) for d, w in targets.items()}
    there = {d: max_rate * moments[d] / everything for d in names}
    # A domain's curvature is its share of the tokens at most; dividing by it lets scarce domains keep pace.
    curvature = {d: max(moments[d] / everything, TOLERANCE) for d in names}
    if whole is None:
        size = min(there[d] / w for d, w in wanted.items() if w > 0)
        goal = {d: w * size for d, w in wanted.items()}
        part = {d: F.col(f"p_{d}") for d in names}
    else:
        size = max_rate
        for _ in range(STEPS):
            size = sum(there[d] if d == whole else min(there[d], w * size) for d, w in wanted.items())
        goal = {d: w * size for d, w in wanted.items() if d != whole}
        part = {d: F.greatest(F.col(f"p_{d}") - wanted[d], F.lit(0.0)) for d in goal}
    push = {d: 0.0 for d in goal}
    for _ in range(STEPS if goal else 0):
        sums = rows.agg(*(F.sum(tokens * F.col(f"p_{d}") * rate).alias(d) for d in goal)).first()
        error = {d: sums[d] / everything - goal[d] for d in goal}
        if whole is not None:
            error = {d: max(e, -push[d] * curvature[d]) for d, e in error.items()}
        if max(map(abs, error.values())) < TOLERANCE:
            break
        push = {d: push[d] + error[d] / curvature[d] for d in goal}
        moved = reduce(lambda a, b: a + b, (part[d] * push[d] for d in goal))
        rate = F.least(F.greatest(F.lit(max_rate) - moved, F.lit(0.0)), F.lit(float(max_rate)))
    return rate


def mixed(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, max_rate: float = 1.0, whole: str | None = None
) -> DataFrame:
    """``doc_id, n_tokens, p_<domain>..., rate, copies`` for every id of ``docs`` (``doc_id``, ``text``).

    ``labelled`` has ``doc_id`` and ``domain``; ``targets`` has a weight for each
    domain. ``copies`` rounds the rate up or down by a hash of the id, with the
    rate as its mean. Rows that share an id are one document. Null and empty
    texts have no tokens and the probabilities of a text without telling words. Without any
    label all rates are ``max_rate``. ``whole`` names a domain to be taken whole;
    the weights of the others are then upper limits, not to be met at its cost.
    """
    targets = targets or TARGETS
    rows = kept(posteriors(docs.select("doc_id", "text"), labelled, list(targets)))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return rows.withColumn("rate", fitted_rate(rows, targets, max_rate, whole)).withColumn("copies", F.floor(F.col("rate") + chance))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document, by the stored quality and toxicity labels."""
    return mixed(read_table(spark, data_dir, "documents"), domain_labels(read_table(spark, data_dir, "labels")))
