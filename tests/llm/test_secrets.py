"""The automaton against Python's own regular expressions."""

import hashlib
import random
import re

from dockstat.llm import secrets
from llm.rows import documents, frame

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
EXPRESSIONS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    "private": (re.compile("-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-+"), lambda m: m[0].endswith("-----")),
    "github": (re.compile("gh[oprsu]_[A-Za-z0-9]+"), lambda m: len(m[0]) >= 40),
    "slack": (re.compile("xox[abprs]-[A-Za-z0-9-]+"), lambda m: len(m[0]) >= 25),
}


def plain(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (expression, good)) in enumerate(EXPRESSIONS.items()) for m in expression.finditer(text or "") if good(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


# Credentials are made up for the test, from pieces that often make up near misses.
PIECES = ["token", "Secret", "api_key", "APIKEY", "password", "=", ":", " ", "  ", '"', "'", "AKIA", "ABCD1234", "é", "0123456789abcdef", "abc", "\n", "zz", "x" * 7,
          "-----BEGIN ", "RSA ", "PRIVATE KEY", "-----", "ghp_", "xoxb-", "A1b2" * 9]


def test_spans_are_those_of_the_expressions(spark, monkeypatch):
    rng = random.Random(5)
    texts = [None, "", "a" * 70_000, "token" + " " * 9000 + "= abcdefgh1", "0" * 31, "0" * 32]
    texts += ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    rows = [(i, text, None, None, "clash", 1, "clash") for i, text in enumerate(texts)]
    found = secrets.with_secrets(frame(spark, rows + rows[:9]).repartition(2)).collect()
    assert len(found) == len(rows) + 9
    for row in found:
        assert [tuple(s) for s in row["secrets"]] == plain(texts[row["doc_id"]])


def test_slices_shorter_than_a_match_change_nothing(monkeypatch):
    monkeypatch.setattr(secrets, "SLICE", 3)
    own = secrets.scanner(secrets.RULES)
    texts = ["é password: abcdefgh12 x", "none", "AKIA" + "B2" * 9]
    kinds = own.matches([text.encode() for text in texts])
    assert [[tuple(s.values()) for s in own.spans(text.encode(), kinds.get(i, 0))] for i, text in enumerate(texts)] == [plain(text) for text in texts]


def test_digests_of_stored_documents(spark, tmp_dir):
    rows = documents() + [(900, "my token = abcdefgh99, é " + "0a" * 20, None, None, "clash", 1, "clash")]
    frame(spark, rows).write.parquet(f"{tmp_dir}/documents.parquet")
    texts = {row[0]: row[1] for row in rows}
    found = secrets.document_secrets(spark, tmp_dir).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = plain(texts[row["doc_id"]])
        written = lambda kinds: ",".join(f"{k}:{a}:{b}" for k, a, b in spans if k in kinds)
        assert row["base_sha256"] == hashlib.sha256(written(secrets.BASE_KINDS).encode()).hexdigest()
        assert row["spans"] == written(EXPRESSIONS)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[0] == kind for s in spans) for kind in secrets.BASE_KINDS]
