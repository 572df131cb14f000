"""Ranked search of all documents for a set of queries, by lengths of impact vectors.

A document has an impact for each of its terms, and its score for a query is the
sum over the query's terms. That is an inner product with a vector of ones, so by
Cauchy and Schwarz it is at most the length of the impacts times the root of the
number of terms. Documents are ordered by length and dealt to buckets. The
longest ones are searched first, and their best scores set a threshold for each
query, under which documents and whole buckets fall without a look at their
terms. Inside a bucket, the exact impacts of a query's weightiest terms and the
length of what remains bound the score more tightly. What survives is scored
exactly, in integers.

Queries come in blocks of ``QUERY_BYTES`` of text, so what is sent to every task
is bounded however many there are. Documents are reduced to the terms of a block's
queries while they are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstat.llm.components import kept
from dockstat.sources.tables import read_table

#: Bytes of queries searched together, documents of a bucket, and documents that set the thresholds.
QUERY_BYTES, BUCKET, LONGEST = 1 << 24, 1 << 13, 1 << 14
#: Terms of a query whose impacts are looked at before the others.
FOCUS = 6
#: Bounds are floating-point numbers; they are raised by this share, so that rounding loses nothing.
SLACK = 1 + 1e-9
#: A-Z in lower case; a space for ASCII characters other than letters and digits. All others are part of a term.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
COUNTS = "doc_id long, n long, terms array<int>, times array<long>"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: number of terms, and how often it has each of those in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                words = terms(text.as_py())
                own = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                rows.append((len(words), *np.unique(own[own >= 0], return_counts=True)))
            ends = pa.array(np.cumsum([0, *(len(row[1]) for row in rows)]), pa.int32())
            whole = lambda i, kind: pa.ListArray.from_arrays(ends, pa.array(np.concatenate([row[i] for row in rows]).astype(kind)))
            if rows:
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": [row[0] for row in rows], "terms": whole(1, np.int32), "times": whole(2, np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS)


def impacts(counts: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``doc_id, length, terms, impacts`` of documents that have one of the queries' terms."""
    table = counts.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes = batch["terms"].value_lengths().to_numpy()
            m = np.repeat(10 + 90 * batch["n"].to_numpy() * n_docs // n_terms, sizes)
            which, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            impact = table.value[which] * (1_000_000_000 * times // (1000 * times + 8 * m))
            starts = np.append(0, np.cumsum(sizes))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "length": np.sqrt(np.add.reduceat(np.square(impact, dtype=float), starts[:-1])), "terms": batch["terms"],
                "impacts": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(impact)),
            })

    return counts.where(F.size("terms") > 0).mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")


class Bucket:
    """Documents in descending order of length, with the postings of each term."""

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by([("length", "descending")])
        self.ids, self.length = rows["doc_id"].combine_chunks(), rows["length"].to_numpy()
        self.order = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        columns = rows["terms"].combine_chunks(), rows["impacts"].combine_chunks()
        which, impact = (column.flatten().to_numpy() for column in columns)
        order = np.argsort(which, kind="stable")
        self.starts = np.searchsorted(which[order], np.arange(n_terms + 1))
        self.docs = np.repeat(np.arange(len(self.length)), columns[0].value_lengths().to_numpy())[order]
        self.impact = impact[order]

    def add(self, scores: np.ndarray, term: int, squares: np.ndarray | None = None) -> None:
        """Add a term's impacts to the scores of the first ``len(scores)`` documents, and their squares."""
        at = slice(self.starts[term], self.starts[term + 1])
        docs, impact = self.docs[at], self.impact[at]
        end = np.searchsorted(docs, len(scores))
        scores[docs[:end]] += impact[:end]
        if squares is not None:
            squares[docs[:end]] += np.square(impact[:end], dtype=float)

    def best(self, query: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``top`` documents at most that can be among the best of all; a score under ``least`` can't."""
        none = np.zeros(0, np.int64)
        n = int(np.searchsorted(-self.length * SLACK * math.sqrt(len(query)), -least, "right"))
        if not n:
            return none, none
        scores, squares = np.zeros(n, np.int64), np.zeros(n)
        for term in query[:FOCUS]:
            self.add(scores, term, squares)
        if len(rest := query[FOCUS:]):
            left = np.sqrt(np.maximum(np.square(self.length[:n]) * SLACK - squares, 0))
            alive = (scores + left * math.sqrt(len(rest))) * SLACK >= least
            if not alive.any():
                return none, none
            for term in rest:
                self.add(scores, term)
            scores[~alive] = 0
        places = np.flatnonzero(scores >= least)
        if len(places) > top:
            places = places[scores[places] >= np.partition(scores[places], -top)[-top]]
            places = places[np.lexsort((self.order[places], -scores[places]))[:top]]
        return places, scores[places]


def searched(vectors: DataFrame, queries: list[np.ndarray], least: np.ndarray, n_terms: int, top: int) -> DataFrame:
    """``query, doc_id, score`` of each bucket's best documents for each query, as far as they reach its ``least`` score."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value[0], shared.value[1].copy()
        for bucket in buckets(batches, n_terms):
            for i, query in enumerate(queries):
                places, scores = bucket.best(query, int(least[i]), top)
                if len(places) >= top:
                    least[i] = max(least[i], scores.min())
                if len(places):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), i, np.int32)), bucket.ids.take(pa.array(places)), pa.array(scores)], schema=schema)

    return vectors.mapInArrow(search, "query int, doc_id long, score long")


def buckets(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[Bucket]:
    rows, size = [], 0
    for batch in batches:
        rows.append(batch)
        size += len(batch)
        if size >= BUCKET:
            yield Bucket(pa.Table.from_batches(rows), n_terms)
            rows, size = [], 0
    if size:
        yield Bucket(pa.Table.from_batches(rows), n_terms)


def ranked(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each query; equal scores by ascending ``doc_id``, null last."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_block(docs: DataFrame, items: dict, top: int) -> DataFrame:
    """Search all documents for some items (an id and its set of terms)."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    counts = kept(term_counts(docs, numbers))
    size = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = size["docs"], size["terms"] or 1
    holders = np.zeros(len(numbers), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    # Weightiest terms first: they are the focus of the bounds.
    queries = [np.array(sorted(map(numbers.get, own), key=lambda t: (-weights[t], t)), np.int64) for own in items.values()]
    vectors = kept(impacts(counts, weights, n_docs, n_terms).repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")))
    share = min(LONGEST / max(n_docs, 1), 1.0)
    cut = (vectors.approxQuantile("length", [1 - share], 0.001) or [0.0])[0]
    first = kept(ranked(searched(vectors.where(F.col("length") >= cut), queries, np.ones(len(queries), np.int64), len(numbers), top), top))
    least = np.ones(len(queries), np.int64)
    for row in first.where(F.col("rank") == top).collect():
        least[row["query"]] = row["score"]
    # A document shorter than this is under the threshold of every query.
    shortest = min(score / math.sqrt(max(len(query), 1)) for score, query in zip(least, queries)) / SLACK
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= float(shortest)))
    found = ranked(first.drop("rank").union(searched(others, queries, least, len(numbers), top)), top)
    ids = spark.createDataFrame(list(enumerate(items)), "query int, item_id long")
    return found.join(F.broadcast(ids), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item with a score above 0.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are left out. Rows with one ``item_id`` make up one item, as do those
    without an id. Each row of ``docs`` is a document of its own, also if ids are
    repeated or null. Texts are read whole; a null or empty one has no terms, and
    an item without terms has no rows, nor have empty tables.
    """
    held = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    blocks = max(math.ceil((held.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_BYTES), 1)
    results = []
    for block in range(blocks):
        own: dict = {}
        for row in held.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(row["item_id"], set()).update(terms(row["text"]))
        if own := {item: found for item, found in own.items() if found}:
            results.append(search_block(docs, own, top))
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results) if results else empty


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
