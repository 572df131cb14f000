"""Near-duplicate documents by SimHash fingerprints, linked by a binary-trie self-join.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``d`` bits
agree on at least one of ``d + 1`` blocks of bits. So each distinct
fingerprint is dealt out once per block, rotated to put that block first, and
the rotated values that share it form one subtree of a binary trie. A task
holds the trie as a sorted array, where a node is a range. It walks pairs of
nodes down together, adds up the bits on which they part, and drops a pair as
soon as these exceed ``d``. Work depends on close pairs, not on all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockstat.llm.components import components, kept
from dockstat.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Shingles hashed at a time, node pairs walked at a time, fingerprints joined at a time.
SHINGLE_BLOCK, PAIR_BLOCK, TRIE_BLOCK = 1 << 16, 1 << 20, 1 << 17
#: A subtree with more fingerprints than this is split over several tasks, by its next bits.
HEAVY_SUBTREE, SPLIT_BITS = 4_000_000, 8


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    n = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLE_BLOCK):
        block = words[start : start + SHINGLE_BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, size: int, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a long. Texts without a word, and nulls, get zero."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", size) for t in texts.cast(pa.binary())], pa.int64())

    return docs.withColumn(out, simhash(F.col(text_col)))


def near_pairs(values: np.ndarray, starts: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of pairs of ``values`` (sorted, distinct) in one subtree and within ``budget`` bits.

    ``starts`` are the first indices of the subtrees, whose roots lie at ``depth``.
    """
    ends = np.append(starts[1:], len(values))
    stack = [(depth, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while stack:
        depth, lo, hi, lo2, hi2, errors = stack.pop()
        same = lo == lo2
        leaf = (hi - lo == 1) & (hi2 - lo2 == 1)
        done = leaf & ~same
        a, b = lo[done], lo2[done]
        close = np.bitwise_count(values[a] ^ values[b]) <= budget
        yield a[close], b[close]
        lo, hi, lo2, hi2, errors, same = (x[~leaf] for x in (lo, hi, lo2, hi2, errors, same))
        if not len(lo):
            continue
        if len(lo) > PAIR_BLOCK:
            for part in (slice(None, len(lo) // 2), slice(len(lo) // 2, None)):
                stack.append((depth, *(x[part] for x in (lo, hi, lo2, hi2, errors))))
            continue
        shift = np.uint64(BITS - 1 - depth)
        mid, mid2 = (np.clip(np.searchsorted(values, ((values[x] >> shift) | np.uint64(1)) << shift), x, y) for x, y in ((lo, hi), (lo2, hi2)))
        children = [
            (lo, mid, lo2, mid2, errors),
            (mid, hi, mid2, hi2, errors),
            (lo, mid, mid2, hi2, errors + 1),
            tuple(x[~same] for x in (mid, hi, lo2, mid2, errors + 1)),
        ]
        merged = [np.concatenate(x) for x in zip(*children)]
        alive = (merged[0] < merged[1]) & (merged[2] < merged[3]) & (merged[4] <= budget)
        stack.append((depth + 1, *(x[alive] for x in merged)))


def union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a`` and ``b``; every set points at its smallest member."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent = up


def links(fingerprints: DataFrame, budget: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``budget`` bits, directly or over others.

    ``fingerprints`` holds distinct longs in its only column. A task returns a
    star per group that it finds, so a dense group costs a link per member.
    """
    (name,) = fingerprints.columns
    width = BITS // (budget + 1)
    turned = F.expr(f"shiftleft(f, turn) | shiftrightunsigned(f, {BITS} - turn)")
    keyed = (
        fingerprints.select(F.col(name).alias("f"), F.explode(F.array(*(F.lit(i * width) for i in range(budget + 1)))).alias("turn"))
        .withColumn("value", F.when(F.col("turn") == 0, F.col("f")).otherwise(turned))
        .withColumn("subtree", F.expr(f"shiftrightunsigned(value, {BITS - width})"))
    )
    heavy = keyed.groupBy("turn", "subtree").count().where(F.col("count") > HEAVY_SUBTREE).select("turn", "subtree", F.lit(True).alias("heavy"))
    branch = F.expr(f"shiftrightunsigned(value, {BITS - width - SPLIT_BITS}) & {2**SPLIT_BITS - 1}")
    masks = F.array(*(F.lit(m) for m in range(2**SPLIT_BITS) if m.bit_count() <= budget))
    pairs = F.transform(masks, lambda m: F.least(branch, branch.bitwiseXOR(m)) * 2**SPLIT_BITS + F.greatest(branch, branch.bitwiseXOR(m)))
    dealt = (
        keyed.join(heavy, ["turn", "subtree"], "left")
        .withColumn("part", F.explode(F.when(F.col("heavy"), pairs).otherwise(F.array(F.lit(0).cast("long")))))
        .repartition("turn", "subtree", "part")
        .select("turn", "part", "value")
        .sortWithinPartitions("turn", "part", F.expr(f"value ^ {-(2**63)}"))
    )

    def joined(rows: pa.Table) -> pa.RecordBatch:
        turn, part = rows["turn"].to_numpy(), rows["part"].to_numpy()
        value = rows["value"].to_numpy().view(np.uint64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        cuts = np.flatnonzero((np.diff(turn) != 0) | (np.diff(part) != 0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(value)]):
            own = value[lo:hi]
            starts = np.flatnonzero(np.diff(own >> np.uint64(BITS - width), prepend=~own[:1])).astype(np.int64)
            parent = np.arange(len(own))
            for a, b in near_pairs(own, starts, width, budget):
                parent = union(parent, a, b)
            member = np.flatnonzero(parent != np.arange(len(own)))
            left, right = np.uint64(turn[lo]), np.uint64((BITS - int(turn[lo])) % BITS)
            found.append(tuple((x >> left) | (x << right) if turn[lo] else x for x in (own[member], own[parent[member]])))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= TRIE_BLOCK:
                rows = pa.Table.from_batches(waiting).combine_chunks()
                key = [rows["turn"].to_numpy(), rows["part"].to_numpy(), rows["value"].to_numpy().view(np.uint64) >> np.uint64(BITS - width)]
                last = np.flatnonzero(np.any([x != x[-1] for x in key], axis=0))
                if len(last):
                    yield joined(rows.slice(0, int(last[-1]) + 1))
                    rows = rows.slice(int(last[-1]) + 1)
                waiting = rows.to_batches()
        if sum(map(len, waiting)):
            yield joined(pa.Table.from_batches(waiting))

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fingerprint and group of every document: ``(id_col, fingerprint, component_id)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest id reachable over links. Null
    and wordless texts have fingerprint zero and link like any other. Repeated
    rows stay. A group in which every id is null has a null ``component_id``.
    """
    marked = kept(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")), shingle_words, "t").drop("t"))
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(links(firsts.select("fingerprint"), max_distance))
    labelled = kept(
        firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    groups = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return (
        marked.join(labelled.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")
        .select(F.col("id").alias(id_col), "fingerprint", "component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
