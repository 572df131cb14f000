"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from dockstat.llm import spelling
from llm.rows import documents, frame


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, ratio=5):
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=(0, None))
        forms[word] = best[1] if -best[0] >= ratio * n else None
        rows[word] = (forms[word], n, len(others), -best[0] if forms[word] else None)
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (row[0], root, *row[1:])
    return rows


def test_forms_and_roots_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    # Made-up words of few letters, so that many are close, with runs of equal letters.
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(3, 7))) for _ in range(500)}
    counts = {word: rng.choice([5, 6, 25, 25, 30, 125, 700, 4000]) for word in words}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {row["word"]: tuple(row)[1:] for row in found.select("word", "form", "root", "n", "n_near", "form_n").collect()} == plain(counts)
    assert found.count() == len(counts)


def test_without_words_there_are_no_forms(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_are_counted_over_whole_texts(spark):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for row in documents() for w in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""))
    found = spelling.counted(spelling.words(frame(spark)), 4, 5).collect()
    assert {row["word"]: row["n"] for row in found} == {w: n for w, n in runs.items() if len(w) >= 4 and n >= 5}
