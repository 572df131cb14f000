"""Scores of texts under a Katz backoff language model of their own corpus.

The model has words and word pairs. Pair counts are discounted by Good-Turing
estimates, and what that frees goes to the words not seen after a context, in
proportion to their own probability; the backoff weight makes a context's
probabilities add up to one exactly.

Counts are kept in tables partitioned by hash, and no task or driver holds a
whole one. Texts are encoded in blocks. A block sends the distinct words that
it holds, with their counts, to the partitions that own them, and gets back
their counts in the whole corpus. It does the same with word pairs, whose
partition is chosen by the context. With its count, a word gets a number, low
if it is frequent, so that pairs pack well. Contexts that are very frequent are
spread by the second word as well. Each block then scores its texts token by token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockstat.llm.components import kept
from dockstat.llm.packing import mixed, owner, pack, slices, unpack
from dockstat.sources.tables import read_table

#: Bytes of text in a block.
BLOCK = 16 << 20
#: Counts up to this are discounted.
DISCOUNTED = 5
#: A context with over this share of all tokens is spread over partitions. There can be 1000 at most.
FREQUENT_SHARE = 1e-3
END = b""


def encoded(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: ids, token counts, training flags, word numbers in a row, and the words' hashes and partitions."""
    number = TaskContext.get().partitionId() << 32
    ids, train, texts, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        words: defaultdict[bytes, int] = defaultdict()
        words.default_factory = words.__len__
        words[END]
        rows = [np.fromiter(map(words.__getitem__, [*text.lower().split(), END]), np.int32) for text in texts]
        # The end keeps number 0; other words are numbered by how often they occur, which packs well.
        tokens = np.concatenate(rows)
        often = np.bincount(tokens)
        often[0] = len(tokens)
        order = np.argsort(-often, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        hashes = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words))[order]
        columns = {
            "block": pa.array([number], pa.int64()),
            "ids": pa.array([ids], pa.list_(pa.int64())),
            "sizes": [pack(np.array([len(row) for row in rows], np.int32))],
            "train": [pack(np.array(train, bool))],
            "tokens": [pack(rank[tokens])],
            "words": [pack(hashes)],
            "owners": [pack(owner(hashes, parts))],
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for i, flag, text in zip(batch["id"].to_pylist(), batch["train"].to_pylist(), batch["text"].cast(pa.binary())):
            ids.append(i)
            train.append(bool(flag))
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BLOCK:
                yield block()
                number, ids, train, texts, size = number + 1, [], [], [], 0
    if ids:
        yield block()


BLOCKS = "block long, ids array<long>, sizes binary, train binary, tokens binary, words binary, owners binary"


class Block:
    """An encoded block: tokens, whether each trains, and the partitions that own the words."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.sizes = unpack(row["sizes"], np.int32)
        self.train = unpack(row["train"], bool)
        self.tokens = unpack(row["tokens"], np.int32)
        self.owners = unpack(row["owners"], np.int32)
        self.order = np.argsort(self.owners, kind="stable")
        self.trains = np.repeat(self.train, self.sizes)

    def answered(self, answers: list[dict], column: str) -> np.ndarray:
        """What the partitions say of the block's words: their ``counts`` in the corpus, or their ``numbers``."""
        values = np.zeros(len(self.order), np.int64)
        values[self.order] = np.concatenate([unpack(a[column], np.int64) for a in sorted(answers, key=lambda a: a["part"])])
        return values

    def pairs(self, totals: np.ndarray, numbers: np.ndarray, parts: int, frequent: float) -> tuple[np.ndarray, ...]:
        """Distinct pairs ``(context, word)`` in order of their partition and the context's number; that partition; the pair of each token."""
        context = np.roll(self.tokens, 1)
        context[np.append(0, np.cumsum(self.sizes)[:-1])] = 0
        pairs, of_token = np.unique(context.astype(np.int64) << 32 | self.tokens, return_inverse=True)
        context, word = pairs >> 32, pairs & 0xFFFFFFFF
        spread = np.where(totals[context] > frequent, mixed(numbers[word].astype(np.uint64) + np.uint64(1)), np.uint64(0))
        own = owner(mixed(numbers[context].astype(np.uint64)) ^ spread, parts)
        order = np.lexsort((numbers[context], own))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return context[order], word[order], own[order], place[of_token]


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Answers ``(block, part, counts, numbers, tokens, types)``; the last two are a partition's own, in one of its rows."""

    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row)
            words = unpack(row["words"], np.uint64)[block.order]
            counts = np.bincount(block.tokens[block.trains], minlength=len(words))[block.order]
            yield pa.RecordBatch.from_pylist([
                {"part": part, "block": row["block"], "words": pack(words[at]), "counts": pack(counts[at])} for part, at in slices(block.owners[block.order], parts)
            ], schema)

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        words = [unpack(row["words"], np.uint64) for row in rows]
        _, which = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(which, np.concatenate([unpack(row["counts"], np.int64) for row in rows])).astype(np.int64)
        numbers = np.empty(len(totals), np.int64)
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(totals)) * parts + rows[0]["part"]
        split = lambda values: [pack(x) for x in np.split(values[which], np.cumsum([len(w) for w in words])[:-1])]
        first = [1] + [0] * (len(rows) - 1)
        return pa.table({
            "block": [row["block"] for row in rows], "part": pa.array([row["part"] for row in rows], pa.int32()), "counts": split(totals), "numbers": split(numbers),
            "tokens": [int(totals.sum()) * f for f in first], "types": [int((totals > 0).sum()) * f for f in first],
        })

    return blocks.mapInArrow(ask, "part int, block long, words binary, counts binary").groupBy("part").applyInArrow(
        answer, "block long, part int, counts binary, numbers binary, tokens long, types long"
    )


def context_sums(which: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each context: pairs seen once, twice, ... up to ``DISCOUNTED``, all their occurrences, and the words' weight."""
    seen = counts > 0
    n = int(which.max()) + 1
    columns = [np.bincount(which, counts == r, n) for r in range(1, DISCOUNTED + 1)]
    return np.stack([*columns, np.bincount(which, counts, n), np.bincount(which, np.where(seen, weight, 0), n)], 1)


def count_pairs(blocks: DataFrame, answers: DataFrame, parts: int, frequent: float) -> DataFrame:
    """Answers ``(block, part, counts, sums, seen, spread)``.

    ``counts`` are those of a block's pairs, ``sums`` those of its contexts.
    One row of each partition has ``seen``, the number of pairs by count, and
    ``spread``, the sums of its share in frequent contexts, by context.
    """

    def ask(asked: pa.Table, answered: pa.Table) -> pa.Table:
        (row,) = asked.to_pylist()
        block = Block(row)
        answers = answered.to_pylist()
        totals, numbers = block.answered(answers, "counts"), block.answered(answers, "numbers")
        context, word, own, of_token = block.pairs(totals, numbers, parts, frequent)
        counts = np.bincount(of_token[block.trains], minlength=len(context)).astype(np.int32)
        return pa.Table.from_pylist([
            {
                "part": part, "block": row["block"], "contexts": pack(np.diff(numbers[context[at]], prepend=0)), "words": pack(numbers[word[at]]),
                "counts": pack(counts[at]), "totals": pack(totals[word[at]]), "often": pack(totals[context[at]] > frequent),
            }
            for part, at in slices(own, parts)
        ], schema)

    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("contexts", "words", "counts", "totals", "often"))])

    def answer(asked: pa.Table) -> pa.Table:
        meta = asked.select(["part", "block"]).to_pylist()
        column = lambda name, kind: [unpack(x.as_py(), kind) for x in asked[name]]
        # Contexts come in ascending order, as differences, which are small.
        contexts = [np.cumsum(steps) for steps in column("contexts", np.int64)]
        cuts = np.cumsum([len(c) for c in contexts])[:-1]
        names, context = np.unique(np.concatenate(contexts), return_inverse=True)
        del contexts
        key = mixed(mixed(names.astype(np.uint64)))[context] ^ mixed(np.concatenate(column("words", np.int64)).astype(np.uint64))
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        counts = np.bincount(which, np.concatenate(column("counts", np.int32))).astype(np.int64)
        sums = context_sums(context[first], counts, np.concatenate(column("totals", np.int64))[first] + 0.5)
        often = np.unique(context[np.concatenate(column("often", bool))])
        spread = [{"context": int(names[c]), "sums": sums[c].tolist()} for c in often]
        seen = [int((counts == r).sum()) for r in range(1, DISCOUNTED + 2)]
        n = len(meta)
        return pa.table({
            "block": [m["block"] for m in meta], "part": pa.array([m["part"] for m in meta], pa.int32()),
            "counts": [pack(c) for c in np.split(counts[which].astype(np.int32), cuts)],
            "sums": [pack(sums[c[np.flatnonzero(np.diff(c, prepend=-1))]]) for c in np.split(context, cuts)],
            "seen": pa.array([seen] + [None] * (n - 1), pa.list_(pa.int64())),
            "spread": pa.array([spread] + [None] * (n - 1), pa.list_(pa.struct([("context", pa.int64()), ("sums", pa.list_(pa.float64()))]))),
        })

    asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        ask, "part int, block long, contexts binary, words binary, counts binary, totals binary, often binary"
    )
    return asked.groupBy("part").applyInArrow(
        answer, "block long, part int, counts binary, sums binary, seen array<long>, spread array<struct<context:long,sums:array<double>>>"
    )


def discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing factor of each count up to ``DISCOUNTED``; where counts are too few to estimate one, one half of an occurrence is taken off."""
    k = DISCOUNTED
    factors = []
    for r in range(1, k + 1):
        plain = 1 - 0.5 / r
        if min(seen) > 0:
            rest = (k + 1) * seen[k] / seen[0]
            good = ((r + 1) * seen[r] / (r * seen[r - 1]) - rest) / (1 - rest) if rest < 1 else plain
            plain = good if 0 < good < 1 else plain
        factors.append(plain)
    return np.array(factors)


def scored(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for every row, learned from rows that meet ``train``.

    Tokens are the words of the text, A-Z lower-cased, and an end; a null text
    is its end only. ``base_score`` is the log10 probability by single words,
    ``score`` that of the backoff model. Repeated rows stay, and count as often.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    blocks = kept(texts.mapInArrow(lambda batches: encoded(batches, parts), BLOCKS))
    words = kept(count_words(blocks, parts))
    blocks = blocks.drop("words")
    size = words.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    n_tokens, n_types = size["tokens"] or 0, size["types"] or 0
    frequent = max(FREQUENT_SHARE * n_tokens, 1.0)
    pairs = kept(count_pairs(blocks, words, parts, frequent))
    by_count = pairs.select(*(F.sum(F.col("seen")[r]).alias(str(r)) for r in range(DISCOUNTED + 1))).first()
    factor = discounts([n or 0 for n in by_count])
    spread: dict[int, np.ndarray] = {}
    shares = pairs.select(F.explode("spread").alias("s")).groupBy("s.context").agg(*(F.sum(F.col("s.sums")[i]) for i in range(DISCOUNTED + 2)))
    for context, *sums in shares.collect():
        spread[context] = np.array(sums)
    whole = n_tokens + 0.5 * (n_types + 1)

    def score(asked: pa.Table, answered: pa.Table) -> pa.Table:
        (row,) = asked.to_pylist()
        block, rows = Block(row), sorted(answered.to_pylist(), key=lambda a: a["part"])
        about_words = [a for a in rows if a["sums"] is None]
        totals, numbers = block.answered(about_words, "counts"), block.answered(about_words, "numbers")
        context, word, own, of_token = block.pairs(totals, numbers, parts, frequent)
        rows = [a for a in rows if a["sums"] is not None]
        counts = np.concatenate([unpack(a["counts"], np.int32) for a in rows])
        sums = np.concatenate([unpack(a["sums"], np.float64) for a in rows]).reshape(-1, DISCOUNTED + 2)
        run = np.cumsum((np.diff(context, prepend=-1) != 0) | (np.diff(own, prepend=-1) != 0)) - 1
        for r in np.flatnonzero(np.diff(run, prepend=-1)):
            if totals[context[r]] > frequent:
                sums[run[r]] = spread[int(numbers[context[r]])]
        # One occurrence more than there is keeps room for unseen words after any context.
        times = sums[:, DISCOUNTED] + 1
        left = times - sums[:, DISCOUNTED] + sums[:, :DISCOUNTED] @ (np.arange(1, DISCOUNTED + 1) * (1 - factor))
        backoff = left / times / (1 - sums[:, DISCOUNTED + 1] / whole)
        alone = (totals[word] + 0.5) / whole
        discounted = counts * np.append(factor, 1.0)[np.clip(counts, 1, DISCOUNTED + 1) - 1]
        chance = np.where(counts > 0, discounted / times[run], backoff[run] * alone)
        starts = np.append(0, np.cumsum(block.sizes)[:-1])
        add = lambda values: np.add.reduceat(values[of_token], starts)
        return pa.table({
            "id": pa.array(block.ids, pa.int64()), "n_tokens": block.sizes.astype(np.int64), "n_known": add((totals[word] > 0).astype(np.int64)),
            "base_score": add(np.log10(alone)), "score": add(np.log10(chance)),
        })

    none = F.lit(None).cast("binary")
    answers = words.select("block", "part", "counts", "numbers", none.alias("sums")).union(pairs.select("block", "part", "counts", none, "sums"))
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(n_tokens).cast("long")).withColumnRenamed("id", id_col)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by id."""
    return F.crc32(F.col(key).cast("string")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a model of four fifths of them."""
    found = scored(read_table(spark, data_dir, "documents"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
