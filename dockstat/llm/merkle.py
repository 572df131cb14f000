"""Document fingerprints as Merkle trees over sentences, paragraphs and sections.

A paragraph is a line; its leaves are its sentences. A section ends after a
paragraph whose hash is a multiple of ``SECTION``, so an inserted paragraph
moves no other section's bounds. A parent's hash is that of its children's
hashes. Equal roots mean equal texts; below different roots, equal sections
can be skipped, and what is left shows where two texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockstat.llm.quality import let

#: Paragraphs in a section, on average.
SECTION = 8
SENTENCE_END = r"(?<=[.!?]) "


def tree(text: Column) -> Column:
    """The tree of a whole text: ``root``, and ``sections`` with ``hash`` and ``paragraphs``.

    A paragraph has its ``hash`` and the short hashes of its ``sentences``. A
    null text has the tree of an empty one.
    """

    def paragraph(line: Column) -> Column:
        hashes = F.transform(F.split(line, SENTENCE_END, -1), lambda s: F.md5(s))
        return let(hashes, lambda h: F.struct(F.md5(F.array_join(h, "")).alias("hash"), F.transform(h, lambda x: F.left(x, F.lit(8))).alias("sentences")))

    def sections(paragraphs: Column) -> Column:
        n = F.size(paragraphs)
        ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | (F.conv(F.right(F.get(paragraphs, i - 1)["hash"], F.lit(4)), 16, 10).cast("int") % SECTION == 0))
        return let(ends, lambda e: F.transform(e, lambda end, k: section(paragraphs, F.coalesce(F.get(e, k - 1), F.lit(0)), end)))

    def section(paragraphs: Column, start: Column, end: Column) -> Column:
        return let(F.slice(paragraphs, start + 1, end - start), lambda own: F.struct(F.md5(F.array_join(F.transform(own, lambda p: p["hash"]), "")).alias("hash"), own.alias("paragraphs")))

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), paragraph)
    return let(let(paragraphs, sections), lambda s: F.struct(F.md5(F.array_join(F.transform(s, lambda x: x["hash"]), "")).alias("root"), s.alias("sections")))


def as_text(of: Column) -> Column:
    """A tree in one string: the root, then sections by ``/``, paragraphs by ``;``, sentences by ``,``."""
    paragraphs = lambda s: F.array_join(F.transform(s["paragraphs"], lambda p: F.array_join(p["sentences"], ",")), ";")
    return F.concat(of["root"], F.lit("/"), F.array_join(F.transform(of["sections"], paragraphs), "/"))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct sentences that two trees have in common, from 0 to 1; 1 for equal roots only."""
    sentences = lambda t: F.array_distinct(F.flatten(F.transform(F.flatten(F.transform(t["sections"], lambda s: s["paragraphs"])), lambda p: p["sentences"])))
    common = let(F.struct(sentences(a).alias("a"), sentences(b).alias("b")), lambda s: 2 * F.size(F.array_intersect(s["a"], s["b"])) / (F.size(s["a"]) + F.size(s["b"])))
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.least(common, F.lit(0.999)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from zero, of the paragraphs of ``a`` that ``b`` lacks, found by way of the sections that differ."""
    hashes = lambda t: F.transform(t["sections"], lambda s: s["hash"])

    def search(known: Column) -> Column:
        sections = a["sections"]
        numbered = F.flatten(F.transform(sections, lambda s: F.transform(s["paragraphs"], lambda p: F.struct(p["hash"].alias("hash"), F.array_contains(known["sections"], s["hash"]).alias("same")))))
        missing = F.transform(numbered, lambda p, i: F.when(~p["same"] & ~F.array_contains(known["paragraphs"], p["hash"]), i))
        return F.filter(missing, lambda i: i.isNotNull())

    paragraphs = F.flatten(F.transform(b["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["hash"])))
    found = let(F.struct(hashes(b).alias("sections"), paragraphs.alias("paragraphs")), search)
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(found)
