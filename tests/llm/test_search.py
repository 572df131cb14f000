"""Ranked search against a plain computation of every score."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockstat.llm import search
from llm.rows import documents, frame

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def plain(docs, items, top=10):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in queries.items():
        scores = []
        for i, counts in held:
            m = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in own if t in counts)
            scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -less) for rank, (less, _, _, i) in enumerate(sorted(scores)[:top], 1) if less < 0]
    return sorted(rows, key=str)


ITEMS = [(1, "alpha beta épée"), (2, "THE same line, in many documents!"), (3, None), (4, "iota iota theta"), (4, "zeta"), (None, "odd text"), (5, "nowhere to be found")]


@pytest.mark.parametrize("bucket, longest, query_bytes", [(1 << 13, 1 << 14, 1 << 24), (7, 12, 20)])
def test_best_documents_are_those_of_a_full_comparison(spark, monkeypatch, bucket, longest, query_bytes):
    monkeypatch.setattr(search, "BUCKET", bucket)
    monkeypatch.setattr(search, "LONGEST", longest)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(search, "FOCUS", 2)
    rows = documents() + [(None, "alpha beta odd", *documents()[0][2:])] * 2
    found = search.search(frame(spark, rows).repartition(3), spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain([row[:2] for row in rows], ITEMS)


def test_without_documents_or_items_nothing_is_found(spark):
    docs, items = frame(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search.search(docs.where("false"), items).isEmpty()
    assert search.search(docs, items.where("false")).isEmpty()


def test_stored_benchmark_is_searched(spark, data_root):
    found = search.benchmark_matches(spark, f"{data_root}/sf0.001")
    docs, items = ([tuple(row) for row in spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()), key=str) == plain(docs, items)
    assert found.where(F.col("rank") > 10).isEmpty()
