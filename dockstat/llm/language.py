"""Language identification with string kernels.

Two texts are alike by the byte n-grams, of one to three bytes, that both
contain: the blended-spectrum presence kernel, normalised so that length does
not matter. The Nyström method describes a text by its kernel values with a
few landmark texts, and kernel ridge regression fits one language against the
rest on these. As n-grams are hashed to a fixed number of cells, landmarks and
regression fold into one matrix from cells to languages, and a batch of texts
is scored by one matrix product.

Short texts share few n-grams with any landmark, so their scores are low in
every language. How common their n-grams are in the language doesn't depend on
their length, and tells them from texts in an unknown language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.sources.tables import read_table

CELLS = 1 << 15
MAX_N = 3
#: Texts per language that the classifier is fitted to, about, and landmarks among them.
FIT_TEXTS, LANDMARKS = 500, 64
RIDGE = 1e-3
UNKNOWN = "und"
#: Texts scored by one product, bytes of a text hashed at a time, and characters of a text scored at a time. A longer text
#: would fill so many cells that it is like none of the texts learned from.
BATCH, BLOCK, PIECE = 128, 1 << 20, 1 << 15
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def present_cells(text: bytes, out: np.ndarray) -> None:
    """Mark in ``out`` the cells of all n-grams of a text."""
    for start in range(0, len(text), BLOCK):
        own = np.frombuffer(text, np.uint8, min(len(text) - start, BLOCK + MAX_N - 1), start).astype(np.uint32)
        gram = own
        for n, mixer in enumerate(MIXERS):
            if n:
                gram = (gram[:-1] << np.uint32(8)) | own[n:]
            out[(gram * np.uint32(mixer & 0xFFFFFFFF) + np.uint32(mixer >> 32)) >> np.uint32(17)] = True


def spectra(texts: pa.Array) -> Iterator[np.ndarray]:
    """Presence matrices of up to ``BATCH`` texts each; capital letters count as small."""
    for start in range(0, len(texts), BATCH):
        part = texts[start : start + BATCH]
        rows = np.zeros((len(part), CELLS), bool)
        for row, text in zip(rows, part):
            present_cells((text.as_py() or "").lower().encode(), row)
        yield rows


def in_pieces(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """The product of every text with ``matrix``: the mean over its pieces, by their length."""
    means = [np.zeros((0, matrix.shape[1]), np.float32)]
    for first in range(0, len(texts), BATCH):
        whole = [text.as_py() or "" for text in texts[first : first + BATCH]]
        pieces = [text[at : at + PIECE] for text in whole for at in range(0, max(len(text), 1), PIECE)]
        found = np.concatenate([unit_rows(rows) @ matrix for rows in spectra(pa.array(pieces, pa.string()))])
        starts = np.cumsum([0, *(-(-max(len(text), 1) // PIECE) for text in whole[:-1])])
        weight = np.array([max(len(piece), 1) for piece in pieces], np.float32)[:, None]
        means.append(np.add.reduceat(found * weight, starts) / np.add.reduceat(weight, starts))
    return np.concatenate(means)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, dtype=np.float32), 1))[:, None]


def fit(rows: np.ndarray, languages: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Names and a matrix from packed presence rows and their languages.

    The matrix has a row per cell, and for each language a column of scores, then
    for each the logarithm of the share of its texts that have the cell, then ones.
    """
    names = sorted(set(languages.tolist()))
    chosen = np.concatenate([np.flatnonzero(languages == name)[:LANDMARKS] for name in names])
    unpack = lambda some: unit_rows(np.unpackbits(some, axis=1).astype(np.float32))
    landmarks = unpack(rows[chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = np.concatenate([unpack(rows[i : i + BATCH]) @ landmarks.T for i in range(0, len(rows), BATCH)]) @ whiten
    target = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    # Languages weigh alike, however many texts each has.
    weight = sum((languages == name) / np.count_nonzero(languages == name) for name in names)[:, None]
    gram = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1])
    scores = landmarks.T @ (whiten @ np.linalg.solve(gram, features.T @ (weight * target)))
    own = [np.unpackbits(rows[languages == name], axis=1) for name in names]
    common = np.log(np.stack([(some.sum(0, dtype=np.int64) + 0.5) / (len(some) + 1) for some in own], 1))
    return names, np.hstack([scores, common, np.ones((len(scores), 1))]).astype(np.float32)


def trained(docs: DataFrame, text: str, language: str, key: str) -> tuple[list[str], np.ndarray] | None:
    """Fit to about ``FIT_TEXTS`` texts of each language, chosen by a hash of ``key``."""
    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in rows.groupBy(language).count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, int(1e6 * min(1.0, FIT_TEXTS / n)))))
    sample = rows.where(F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1_000_000)) < share[F.col(language)])

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for rows in spectra(texts) for row in np.packbits(rows, axis=1)], pa.binary())

    found = sample.select(F.col(language).alias("language"), packed(F.col(text)).alias("cells")).orderBy("language", F.xxhash64("cells")).collect()
    if not found:
        return None
    return fit(np.frombuffer(b"".join(row["cells"] for row in found), np.uint8).reshape(len(found), -1), np.array([row["language"] for row in found]))


def identified(docs: DataFrame, train: Column | None = None, text: str = "text", language: str = "lang", key: str = "doc_id") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` (0 to 1) to every row; columns of these names are replaced, others stay.

    The classifier learns from the rows that have a language and meet
    ``train``, and predicts from texts alone. ``familiarity`` is the share of the
    language's texts that have an n-gram of this text, as a geometric mean. A
    null text, one without a letter, and any text where nothing could be learned
    get ``und`` and zeros. Very long texts are scored piece by piece, so length
    doesn't lower a score; equal texts get equal results. A table without rows
    stays one.
    """
    model = trained(docs if train is None else docs.where(train), text, language, key)
    names, matrix = model or ([UNKNOWN], np.zeros((CELLS, 3), np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    @F.arrow_udf("struct<lang_pred:string,score:double,familiarity:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = in_pieces(texts, shared.value)
        row, best = np.arange(len(found)), found[:, : len(names)].argmax(1)
        lettered = np.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], bool) & (model is not None)
        languages = [names[i] if some else UNKNOWN for i, some in zip(best, lettered)]
        level = np.where(lettered, np.clip((1 + found[row, best]) / 2, 0, 1), 0.0)
        familiarity = np.where(lettered, np.exp(found[row, len(names) + best] / np.maximum(found[:, -1], 1)), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(level, pa.float64()), pa.array(familiarity, pa.float64())], ["lang_pred", "score", "familiarity"]
        )

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "familiarity")]
    free = "_" + max(docs.columns, key=len)
    return docs.withColumn(free, predict(F.col(text))).select(*others, f"{free}.*")


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those that have one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identified(docs, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
