"""Documents made up for the tests, with nulls, repeats, ties, odd characters and long texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, block int, word string"


def documents(seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    words = ["alpha", "beta", "Gamma", "delta,", "épée", "straße", "zeta", "eta.", "theta", "iota"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(30), line(25)]
    texts = [None, "", " ", "\n\n", "a", "x" * 5000, "\0odd\0 text", "two  spaces\tand tabs", "The same line in many documents"]
    for _ in range(40):
        parts = [line(rng.randint(1, 40)) for _ in range(rng.randint(1, 4))]
        parts.insert(rng.randint(0, len(parts)), rng.choice([*shared, "  The SAME line in many documents\t"]))
        texts.append("\n".join(parts))
    texts += texts[12:18] + [line(20_000)]
    return [(i, text, rng.choice(["en", "fr", None]), "hub" if i % 3 else None, "clash", 1, "clash") for i, text in enumerate(texts)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
