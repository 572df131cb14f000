"""Byte-level BPE encoding and decoding.

The split pattern cuts a text into pieces, and pairs of tokens merge within a
piece only, lowest rank first, then leftmost. Merges are driven by a rank
queue: a bucket per rank holds positions in a linked list of tokens, and a
two-level bitmap finds the first bucket with an entry. A merge leaves the old
entries of its neighbours in place; they are skipped as stale when their turn
comes. As pieces don't affect each other, one queue merges many of them
together, a bucket at a time, in arrays. A piece of many megabytes is no
special case.

Spark deals out the texts; a task encodes them in Arrow batches and remembers
words that it has seen, up to ``CACHED_WORDS``.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.sources.tables import read_table

#: Contractions, words, numbers and symbols with a leading space; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Encoded words that a worker keeps, characters of text encoded together, bytes merged by one queue, and pairs looked up together.
CACHED_WORDS, TEXT_BLOCK, MERGE_BLOCK, RANK_BLOCK = 150_000, 2 << 20, 1 << 20, 1 << 16
WORD_BITS = 256
#: White space other than a space and a line feed.
RARE_SPACE = re.compile(r"[^\S \n]")
NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """List positions in a bucket per merge rank, under a bitmap of the ranks in use."""

    def __init__(self, ranks: np.ndarray):
        """``ranks`` holds the rank at each position, or ``NO_RANK``."""
        self.order = np.argsort(ranks, kind="stable").astype(np.int32)
        ordered = ranks[self.order]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ranks)])
        self.first = dict(zip(ordered[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(ranks)])))
        self.first.pop(NO_RANK, None)
        self.later: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0
        for rank in self.first:
            self.mark(rank)

    def mark(self, rank: int) -> None:
        word, bit = divmod(rank, WORD_BITS)
        self.words[word] = self.words.get(word, 0) | 1 << bit
        self.summary |= 1 << word

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        for rank, position in zip(ranks.tolist(), positions.tolist()):
            if rank in self.later:
                self.later[rank].append(position)
            else:
                self.later[rank] = [position]
                self.mark(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use, and all positions in its bucket, stale ones included."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        start, end = self.first.pop(rank, (0, 0))
        positions = self.order[start:end]
        if rank in self.later:
            positions = np.unique(np.append(positions, np.array(self.later.pop(rank), np.int32)))
        return rank, positions


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> dict[int, bytes]:
    """The bytes of each token by rank; all that decoding needs."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Codec:
    """A vocabulary, and a bounded memory of encoded words."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {token: rank for rank, token in token_bytes(vocabulary).items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        rank_of = self.ranks.get
        joins = sorted(
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if (left := rank_of(token[:k])) is not None and (right := rank_of(token[k:])) is not None
        )
        self.joins, self.joined = np.array([x[0] for x in joins] + [2**63 - 1]), np.array([x[1] for x in joins] + [NO_RANK], np.int32)
        #: Tokens that can go on to a token of lower rank: their merges must not run side by side in a piece.
        self.early = {part for key, rank in joins for part in (key >> 32, key & 0xFFFFFFFF) if rank < part and part not in self.of_byte}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.joins, key)
        return np.where(self.joins[at] == key, self.joined[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as 32-bit numbers in a row."""
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        starts = np.cumsum([0, *map(len, pieces)])
        opens = np.zeros(n + 1, bool)
        opens[starts] = True
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        pair = np.full(n, NO_RANK, np.int32)
        for a in range(0, n - 1, RANK_BLOCK):
            b = min(a + RANK_BLOCK, n - 1)
            pair[a:b] = np.where(opens[a + 1 : b + 1], NO_RANK, self.rank(token[a:b], token[a + 1 : b + 1]))
        alive = np.ones(n, bool)
        queue = RankQueue(pair)
        while queue.summary:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if len(at) > 1:
                if rank in self.early:
                    first = np.diff(np.searchsorted(starts, at, "right"), prepend=-1) != 0
                    queue.push(np.full((~first).sum(), rank), at[~first])
                    at = at[first]
                elif (touching := after[at[:-1]] == at[1:]).any():
                    place = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(False, touching), 0, place))
                    at = at[(place - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            end = after[gone]
            token[at], after[at], before[end], pair[gone], alive[gone] = rank, end, at, NO_RANK, False
            pair[at] = NO_RANK
            left = np.concatenate([before[at[~opens[at]]], at[~opens[end]]])
            if len(left):
                found = self.rank(token[left], token[after[left]])
                pair[left] = found
                some = found != NO_RANK
                queue.push(found[some], left[some])
        ids = token[alive].tobytes()
        cuts = 4 * np.append(0, np.cumsum(alive))[starts]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def learn(self, words: set[str]) -> None:
        """Encode words and remember them, by way of their distinct pieces."""
        plain = {word for word in words if word[1:].isalpha() and word[0] == " "}
        split = {word: self.split(word) for word in words - plain}
        block: dict[str, bytes] = {}
        size = 0
        for piece in plain.union(*split.values()) - self.words.keys():
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.words[piece] = rank.to_bytes(4, "little")
                continue
            block[piece] = raw
            size += len(raw)
            if size >= MERGE_BLOCK:
                self.words.update(zip(block, self.merge(list(block.values()))))
                block, size = {}, 0
        if block:
            self.words.update(zip(block, self.merge(list(block.values()))))
        for word, parts in split.items():
            self.words[word] = b"".join([self.words[part] for part in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit numbers in a row.

        A space between two other characters always opens a piece, so a text that
        has no other spaces is looked up by the words that they open.
        """
        # Cut twice, as all words of many texts at a time would fill the memory.
        words: set[str] = set()
        for text in texts:
            words.update(self.cut(text))
        if len(self.words) > CACHED_WORDS:
            # Words that come again now are likely to do so later.
            self.words = {word: self.words[word] for word in words & self.words.keys()}
        if missing := words - self.words.keys():
            self.learn(missing)
        return [b"".join(map(self.words.__getitem__, self.cut(text))) for text in texts]

    def cut(self, text: str) -> list[str]:
        # A space next to other white space, or at an end of the text, may not open a piece.
        wide = "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
        if wide or "\0" in text or RARE_SPACE.search(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec per worker process, kept from task to task."""
    return Codec(vocabulary)


def vocabulary_bytes(path: str | None = None) -> bytes:
    """The vocabulary file (under a megabyte): one ``base64-token rank`` per line."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text, without special tokens.

    A null or empty text has no ids. A column named ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own, rows, block, size = codec(shared.value), [], [], 0
        for text in texts:
            block.append(text.as_py() or "")
            size += len(block[-1])
            if size >= TEXT_BLOCK:
                rows += own.encode(block)
                block, size = [], 0
        rows += own.encode(block)
        ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
        flat = b"".join(rows)
        rows.clear()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(docs: DataFrame, vocabulary: str | None = None, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the token ids stand for; null ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        token, values, ends = token_bytes(shared.value).__getitem__, ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths()))
        return pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return docs.withColumn(bytes_col, text(F.coalesce(ids_col, F.array().cast("array<int>"))))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; token count and digests of ids and bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(docs)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
