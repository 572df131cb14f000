"""Removal of long passages that occur earlier in a corpus, by suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

Not every suffix has to be indexed. Each string of ``LENGTH`` bytes is named
after its minimiser, the 32-byte gram in it with the smallest hash. Strings in
a row that share a minimiser form a segment, and only segments whose gram also
occurs in other surroundings can differ from all others and still hold repeated
strings; segments repeated as a whole are known by their hash. The suffixes of
those few are indexed exactly, by partition of their gram: in document order,
each batch gets a suffix array, is scanned against the levels of the index for
matches of ``LENGTH`` bytes, and becomes a level itself; levels of similar size
are merged, so a suffix is merged a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm.components import kept
from dockstat.llm.packing import mixed, owner, pack, slices, unpack
from dockstat.sources.tables import read_table

LENGTH, GRAM = 100, 32
#: Bytes of text in a block, bytes hashed at a time, and suffixes in a batch of the index.
BLOCK, CHUNK, BATCH = 12 << 20, 1 << 21, 1 << 19
#: A gram with more blocks than this in which its surroundings differ has its strings indexed one by one, spread over partitions.
FREQUENT = 2000
REPEATED, CHECKED, SPREAD = 1, 2, 3

BYTE_HASH = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Hashes:
    """Hashes of any substring of some bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        def powers(base: np.uint64) -> np.ndarray:
            factors = np.full(len(data) + 1, base)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_HASH[data] * powers(FACTOR)[:-1], out=self.sums[1:])
        self.scale = powers(INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = mixed((self.sums[end] - self.sums[start]) * self.scale[start])
        return x ^ (x >> np.uint64(32))


def segments(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of documents that lie in ``data`` one after another.

    Returns for each the start of its first string, the number of strings, the
    hash of its gram, that of all its bytes, and the number of its document.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none.astype(np.uint64), none
    hashes = Hashes(data)
    first = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(first, first + GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | first.astype(np.uint64)
    span, window = 1, LENGTH - GRAM + 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    gram = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)[: len(gram)]
    inside = np.arange(len(gram)) + LENGTH <= np.cumsum(sizes)[doc]
    opens = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (inside[1:] != inside[:-1]) | (doc[1:] != doc[:-1])))
    count = np.diff(np.append(opens, len(gram)))
    used = inside[opens]
    start, count = opens[used], count[used]
    whole = hashes.of(start, start + count + LENGTH - 1) ^ mixed(count.astype(np.uint64))
    return start, count, grams[gram[start]], whole, doc[start]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their ids, sizes in bytes, and texts."""
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
            "sizes": [pack(np.array([len(t) for t in texts], np.int64))], "text": [pack(np.frombuffer(b"".join(texts), np.uint8))],
        })

    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
            ids.append(i)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BLOCK:
                yield block()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield block()


class Block:
    """A block of documents and all of its segments, in the order of its bytes."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.sizes, self.data = unpack(row["sizes"], np.int64), unpack(row["text"], np.uint8)
        self.order = np.array([2**63 - 1 if i is None else i for i in self.ids])
        ends = np.cumsum(self.sizes)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(CHUNK, len(self.data), CHUNK)), len(ends)))
        found, doc = [], 0
        for cut in cuts:
            base = int(ends[doc - 1]) if doc else 0
            start, count, gram, whole, own = segments(self.data[base : int(ends[cut - 1]) if cut else 0], self.sizes[doc:cut])
            found.append((start + base, count, gram, whole, own + doc))
            doc = max(doc, int(cut))
        self.start, self.count, self.gram, self.whole, doc = (np.concatenate(x) for x in zip(*found))
        self.id = self.order[doc]

    def first_wholes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct segments by key, the earliest of each, and the key number of every segment."""
        key = mixed(self.gram) ^ self.whole
        order = np.lexsort((self.start, self.id, key))
        opens = np.diff(key[order], prepend=~key[order][:1]) != 0
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(opens) - 1
        return key[order][opens], order[opens], which

    def verdicts(self, answers: list[dict], parts: int) -> np.ndarray:
        """For each segment, 0 or one of ``REPEATED, CHECKED, SPREAD``."""
        keys, first, which = self.first_wholes()
        answered = lambda kind: np.concatenate([np.zeros(0, np.uint8), *(unpack(a["answer"], np.uint8) for a in sorted(answers, key=lambda a: a["part"]) if a["kind"] == kind)])
        later = np.empty(len(keys), np.uint8)
        later[np.argsort(owner(keys, parts), kind="stable")] = answered("whole")
        grams, gram = np.unique(self.gram[first], return_inverse=True)
        mode = np.empty(len(grams), np.uint8)
        mode[np.argsort(owner(grams, parts), kind="stable")] = answered("gram")
        verdict = np.full(len(self.start), REPEATED, np.uint8)
        verdict[first] = np.where(later == 1, REPEATED, mode[gram])
        return verdict


def ask_segments(parts: int):
    """Send distinct segments, and distinct grams with a mark of what surrounds them, to their partitions."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("kind", pa.string()), ("keys", pa.binary()), ("about", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row)
            keys, first, _ = block.first_wholes()
            grams, at, gram = np.unique(block.gram[first], return_index=True, return_inverse=True)
            marks = np.where(np.bincount(gram, minlength=len(grams)) > 1, 0, block.whole[first][at].astype(np.uint32) | 1).astype(np.uint32)
            for kind, names, about in (("whole", keys, block.id[first]), ("gram", grams, marks)):
                own = owner(names, parts)
                order = np.argsort(own, kind="stable")
                yield pa.RecordBatch.from_pylist([
                    {"part": part, "block": row["block"], "kind": kind, "keys": pack(names[order][at]), "about": pack(about[order][at])} for part, at in slices(own[order], parts)
                ], schema)

    return ask


def answer_segments(asked: pa.Table) -> pa.Table:
    """Which segments occur earlier, and which grams occur in several surroundings."""
    rows = sorted(asked.to_pylist(), key=lambda row: (row["kind"], row["block"]))
    answers = []
    for kind in ("gram", "whole"):
        own = [row for row in rows if row["kind"] == kind]
        keys = [unpack(row["keys"], np.uint64) for row in own]
        about = np.concatenate([np.zeros(0, np.int64), *(unpack(row["about"], np.uint32 if kind == "gram" else np.int64) for row in own)]).astype(np.int64)
        names, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
        order = np.lexsort((about, which))
        opens = np.diff(which[order], prepend=-1) != 0
        if kind == "whole":
            found = np.ones(len(which), np.uint8)
            found[order[opens]] = 0
        else:
            low, high = about[order[opens]], about[order[np.append(np.flatnonzero(opens)[1:], len(order)) - 1]] if len(order) else about
            mode = np.where((low == 0) | (low != high), np.where(np.bincount(which, minlength=len(names)) > FREQUENT, SPREAD, CHECKED), 0).astype(np.uint8)
            found = mode[which]
        answers += [
            {"block": row["block"], "part": row["part"], "kind": kind, "answer": pack(part)} for row, part in zip(own, np.split(found, np.cumsum([len(k) for k in keys])[:-1]))
        ]
    return pa.Table.from_pylist(answers, ANSWER)


ANSWER = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("kind", pa.string()), ("answer", pa.binary())])
ANSWERS = "block long, part int, kind string, answer binary"


def strings_to_check(block: Block, verdict: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``start, count, id, part`` of the runs of strings to look up, in order of their partition."""
    checked, spread = np.flatnonzero(verdict == CHECKED), np.flatnonzero(verdict == SPREAD)
    each = np.repeat(spread, block.count[spread])
    offset = np.arange(len(each)) - np.repeat(np.cumsum(block.count[spread]) - block.count[spread], block.count[spread])
    single = block.start[each] + offset
    words = block.data[single[:, None] + np.arange(0, LENGTH, 1)] if len(single) else np.zeros((0, LENGTH), np.uint8)
    own = (BYTE_HASH[words] * np.multiply.accumulate(np.full(LENGTH, FACTOR))).sum(1, dtype=np.uint64)
    start = np.append(block.start[checked], single)
    count = np.append(block.count[checked], np.ones(len(single), np.int64))
    part = owner(np.append(block.gram[checked], own), parts)
    order = np.argsort(part, kind="stable")
    return start[order], count[order], np.append(block.id[checked], block.id[each])[order], part[order]


class SuffixIndex:
    """Levels of sorted suffixes, cut to ``LENGTH`` bytes, each over twice as large as the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index a batch; true for the suffixes that begin like an earlier one, in the batch or in a level."""
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        earlier = np.append(False, array[1:] == array[:-1])
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, array), len(level) - 1)
            earlier |= level[place] == array
        new = array[~earlier]
        if len(new):
            self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))
        found = np.empty(len(order), bool)
        found[order] = earlier
        return found


def answer_strings(asked: pa.Table) -> pa.Table:
    """For each string of each run, whether it occurs earlier."""
    rows = sorted(asked.to_pylist(), key=lambda row: row["block"])
    counts = [unpack(row["counts"], np.int64) for row in rows]
    count, ids = np.concatenate(counts), np.concatenate([unpack(row["ids"], np.int64) for row in rows])
    data = np.concatenate([unpack(row["text"], np.uint8) for row in rows])
    start = np.append(0, np.cumsum(count + LENGTH - 1))[:-1]
    place = np.append(0, np.cumsum(count))
    order = np.argsort(ids, kind="stable")
    views = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    found, index = np.zeros(place[-1], bool), SuffixIndex()
    sizes = np.cumsum(count[order])
    bounds = np.unique(np.append(np.searchsorted(sizes, np.arange(BATCH, sizes[-1], BATCH)), len(order)))
    for low, high in zip([0, *bounds[:-1]], bounds):
        batch = order[low:high]
        within = np.arange(count[batch].sum()) - np.repeat(np.cumsum(count[batch]) - count[batch], count[batch])
        suffixes = np.ascontiguousarray(views[np.repeat(start[batch], count[batch]) + within]).view(f"S{LENGTH}").ravel()
        found[np.repeat(place[batch], count[batch]) + within] = index.add(suffixes)
    ends = np.cumsum([c.sum() for c in counts])[:-1]
    return pa.Table.from_pylist(
        [{"block": row["block"], "part": row["part"], "kind": "string", "answer": pack(part.astype(np.uint8))} for row, part in zip(rows, np.split(found, ends))], ANSWER
    )


def repeated_bytes(block: Block, answers: list[dict], parts: int) -> np.ndarray:
    """True for each byte of the block that goes."""
    verdict = block.verdicts(answers, parts)
    change = np.zeros(len(block.data) + 1, np.int64)
    whole = verdict == REPEATED
    np.add.at(change, block.start[whole], 1)
    np.add.at(change, block.start[whole] + block.count[whole], -1)
    repeated = np.cumsum(change)[:-1] > 0
    start, count, _, _ = strings_to_check(block, verdict, parts)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = [unpack(a["answer"], np.uint8) for a in sorted(answers, key=lambda a: a["part"]) if a["kind"] == "string"]
    repeated[np.repeat(start, count) + within] = np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool)
    passed = np.append(0, np.cumsum(repeated))
    end = np.arange(1, len(repeated) + 1)
    return passed[end] > passed[np.maximum(end - LENGTH, 0)]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, spans, kept`` for every row.

    ``spans`` are the removed runs of bytes, ``start`` from zero and ``length``;
    ``kept`` is the rest, which may begin or end within a character. A null
    text is empty. Rows with one id are taken in the order they are read, and a
    row without an id comes after all others. Strings don't run on from one
    document to the next, and are judged as they are in the input.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = kept(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(blocks_of, "block long, ids array<long>, sizes binary, text binary"))
    asked = blocks.mapInArrow(ask_segments(parts), "part int, block long, kind string, keys binary, about binary")
    segment_answers = kept(asked.groupBy("part").applyInArrow(answer_segments, ANSWERS))
    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("counts", pa.binary()), ("ids", pa.binary()), ("text", pa.binary())])

    def ask_strings(own: pa.Table, answered: pa.Table) -> pa.Table:
        (row,) = own.to_pylist()
        block = Block(row)
        start, count, ids, part = strings_to_check(block, block.verdicts(answered.to_pylist(), parts), parts)
        rows = []
        for number, at in slices(part, parts):
            size = count[at] + LENGTH - 1
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            text = block.data[np.repeat(start[at], size) + within]
            rows.append({"part": number, "block": row["block"], "counts": pack(count[at]), "ids": pack(ids[at]), "text": pack(text)})
        return pa.Table.from_pylist(rows, schema)

    def result(own: pa.Table, answered: pa.Table) -> pa.Table:
        (row,) = own.to_pylist()
        block = Block(row)
        gone = repeated_bytes(block, answered.to_pylist(), parts)
        ends = np.cumsum(block.sizes)
        opens = np.zeros(len(gone) + 1, bool)
        opens[ends - block.sizes] = True
        starts = np.flatnonzero(gone & (opens[:-1] | ~np.append(False, gone[:-1])))
        stops = np.flatnonzero(gone & (opens[1:] | ~np.append(gone[1:], False))) + 1
        own_spans = np.append(0, np.searchsorted(starts, ends))
        document = np.searchsorted(ends, starts, "right")
        spans = pa.StructArray.from_arrays([pa.array(starts - (ends - block.sizes)[document]), pa.array(stops - starts)], ["start", "length"])
        rest, left = block.data[~gone].tobytes(), np.append(0, np.cumsum(~gone))
        kept_at = left[np.append(0, ends)]
        return pa.table({
            "id": pa.array(block.ids, pa.int64()), "n_bytes": block.sizes, "spans": pa.ListArray.from_arrays(pa.array(own_spans, pa.int32()), spans),
            "kept": pa.array([rest[a:b] for a, b in zip(kept_at[:-1].tolist(), kept_at[1:].tolist())], pa.binary()),
        })

    looked_up = blocks.groupBy("block").cogroup(segment_answers.groupBy("block")).applyInArrow(ask_strings, "part int, block long, counts binary, ids binary, text binary")
    answers = segment_answers.union(looked_up.groupBy("part").applyInArrow(answer_strings, ANSWERS))
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(result, "id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary")
    return found.withColumnRenamed("id", id_col)


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes before and removed, removed runs, and the digest of what is left, of every document."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
