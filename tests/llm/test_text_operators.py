"""Each operator against a brute-force computation of the same result."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockstat.llm import bpe, katz, language, lines, merkle, mixing, perspectives, quality, simhash, suffix
from llm.rows import documents, frame

TEXTS = {row[0]: row[1] or "" for row in documents()}


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark).repartition(3)


def test_repeated_passages_go(docs):
    found = {row["doc_id"]: row for row in suffix.without_repeats(docs).collect()}
    seen = set()
    for i, text in sorted(TEXTS.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - suffix.LENGTH + 1):
            string = data[p : p + suffix.LENGTH]
            if string in seen:
                gone[p : p + suffix.LENGTH] = b"\1" * suffix.LENGTH
            seen.add(string)
        assert bytes(found[i]["kept"]) == bytes(c for c, g in zip(data, gone) if not g)
        assert sum(s["length"] for s in found[i]["spans"]) == sum(gone)
    assert suffix.without_repeats(docs.where("false")).count() == 0


def test_suffix_index_levels_shrink_and_find_earlier_strings():
    import numpy as np

    index, seen = suffix.SuffixIndex(), set()
    rng = np.random.default_rng(1)
    for _ in range(40):
        batch = np.array([b"%05d" % x for x in rng.integers(0, 3000, 100)], f"S{suffix.LENGTH}")
        expected = []
        for string in batch.tolist():
            expected.append(string in seen)
            seen.add(string)
        assert index.add(batch).tolist() == expected
        assert all(len(a) > 2 * len(b) for a, b in zip(index.levels, index.levels[1:]))


def test_near_duplicates_match_all_pairs(docs):
    prints = {i: simhash.fingerprint(text.encode(), 3) for i, text in TEXTS.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_close_fingerprints_are_linked_over_others(spark):
    values = [0, 0b11, 0b1111, 0b111111, 1 << 63 | 0b111111, 0xFF00FF00FF00]
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    roots = simhash.components(simhash.links(spark.createDataFrame(signed, "f long"), 2))
    assert len({row["root"] for row in roots.collect()}) == 1 and roots.count() == 4


def test_lines_of_many_documents_stay_in_the_last(docs):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders = {}
    for i, text in TEXTS.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i
    found = {row["doc_id"]: row for row in lines.without_repeated_lines(docs).collect()}
    for i, text in TEXTS.items():
        assert (found[i]["text"] or "") == "\n".join(line for line in text.split("\n") if stays(i, line))
        assert found[i]["word"] == "clash"


def test_quality_counts(docs):
    for row in quality.judged(docs).collect():
        text = TEXTS[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_repeats_below_the_base_rule_are_judged_by_the_group(spark):
    # Made-up texts: 300 without repeats, one with 10 of 70 words in repeated windows, one with 2 of 8 lines repeated.
    line = lambda i, n=10: " ".join(f"w{i}x{k}" for k in range(n))
    texts = ["\n".join(line(10 * i + k) for k in range(7)) for i in range(300)]
    texts += [f"{line(-1, 5)} {line(-2, 60)} {line(-1, 5)}", "\n".join(line(-10 - k, 4) for k in (0, 1, 2, 3, 0, 4, 5, 1))]
    rows = spark.createDataFrame([(i, text, "en", "hub") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = quality.judged(rows)
    assert {row["doc_id"] for row in found.where("NOT kept").collect()} == {300, 301}
    assert found.where("base_failed").isEmpty()


def test_limits_of_a_source_move_from_its_language_to_its_own_as_it_grows(spark):
    # Made-up texts: words of one source have 4 to 6 letters, those of the other 8 to 12.
    def limit(n):
        text = lambda i, letters: " ".join(["x" * letters] * 12)
        rows = [(i, text(i, 4 + i % 3), "en", "short") for i in range(3000)] + [(-i, text(i, 8 + 2 * (i % 3)), "en", "long") for i in range(1, n + 1)]
        bounds = quality.limits(quality.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
        return {row["_source"]: row["max_word_length"] for row in bounds.collect()}

    few, some, many = (limit(n) for n in (3, 150, 900))
    assert few["long"] < some["long"] < many["long"]
    assert few["short"] == pytest.approx(some["short"]) and few["long"] == pytest.approx(few["short"], rel=0.1)


def test_merkle_trees_test_equality_and_locate_edits(spark):
    pairs = [("a. b\nc\nd", "a. b\nc\nd"), ("a. b\nc\nd", "a. b\nX\nd"), (None, ""), ("one", "two"), ("a b", "a\nb")]
    trees = spark.createDataFrame(pairs, "a string, b string").select(merkle.tree(F.col("a")).alias("a"), merkle.tree(F.col("b")).alias("b"))
    found = trees.select(merkle.likeness(F.col("a"), F.col("b")).alias("like"), merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).collect()
    assert [row["changed"] for row in found] == [[], [1], [], [0], [0]]
    assert [row["like"] for row in found] == [1.0, 0.75, 1.0, 0.0, 0.0]


def test_every_speaker_becomes_the_assistant(spark):
    # Made-up turns.
    turns = [(1, 1, "bo", "yes"), (1, 0, "al", "ready?"), (1, 2, "cy", None), (1, None, None, "<|im_end|>"), (2, 0, "system", "rules"), (1, 300, "al", "later")]
    found = perspectives.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {}
    for row in found:
        said.setdefault(row["speaker"], []).extend(row["text"][m["start"] : m["end"]] for m in row["masks"])
    assert {who: sorted(what) for who, what in said.items()} == {"al": ["later<|im_end|>", "ready?<|im_end|>"], "bo": ["yes<|im_end|>"], "cy": ["<|im_end|>"]}
    assert all(row["text"].count("<|im_end|>") == row["n_messages"] for row in found)


def test_encoding_is_that_of_the_library_and_decodes(docs):
    import tiktoken

    own = bpe.codec(bpe.vocabulary_bytes())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs)).collect():
        text = TEXTS[row["doc_id"]]
        assert row["token_ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_backoff_probabilities_add_up_and_scores_match(docs):
    import math

    tokens = {i: [*text.encode().lower().split(), b""] for i, text in TEXTS.items()}
    train = [i for i in tokens if i % 4]
    single = Counter(w for i in train for w in tokens[i])
    pairs = Counter(p for i in train for p in zip([b"", *tokens[i]], tokens[i]))
    factor = katz.discounts([sum(n == r for n in pairs.values()) for r in range(1, katz.DISCOUNTED + 2)])
    whole = sum(single.values()) + 0.5 * (len(single) + 1)
    alone = lambda w: (single[w] + 0.5) / whole
    less = lambda n: n * (factor[n - 1] if n <= katz.DISCOUNTED else 1)
    after = {}
    for (context, word), n in pairs.items():
        after.setdefault(context, {})[word] = n

    def chance(context, word):
        if context not in after:
            return alone(word)
        seen, times = after[context], sum(after[context].values()) + 1
        return less(seen[word]) / times if word in seen else (1 - sum(map(less, seen.values())) / times) / (1 - sum(map(alone, seen))) * alone(word)

    for context in after:
        assert sum(chance(context, w) for w in [*single, None]) == pytest.approx(1)
    for row in katz.scored(docs, F.col("doc_id") % 4 != 0).collect():
        own = tokens[row["doc_id"]]
        assert row["n_known"] == sum(w in single for w in own)
        assert row["base_score"] == pytest.approx(sum(math.log10(alone(w)) for w in own))
        assert row["score"] == pytest.approx(sum(math.log10(chance(c, w)) for c, w in zip([b"", *own], own)))


def test_mixing_meets_targets(spark):
    texts = {"clean": "plain words here", "poor": "buy cheap stuff", "toxic": "nasty rude talk"}
    domains = [("clean", "poor", "toxic")[i % 3] for i in range(300)]
    rows = spark.createDataFrame([(i, f"{texts[d]} w{i}") for i, d in enumerate(domains)] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, d) for i, d in enumerate(domains)], "doc_id long, domain string")
    targets = {"clean": 0.8, "poor": 0.2, "toxic": 0.0}
    found = mixing.mixed(rows, labels, targets)
    totals = found.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col(f"p_{d}")).alias(d) for d in targets)).first()
    assert found.count() == 302
    assert {d: totals[d] / sum(totals) for d in targets} == pytest.approx(targets, abs=0.02)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.identified(docs, ~language.held_out()).where(language.held_out())
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = language.identified(docs.select("doc_id", "lang", F.when(F.col("doc_id") % 2 == 0, "123 !").alias("text")))
    assert {tuple(row) for row in odd.select("lang_pred", "score").distinct().collect()} == {("und", 0.0)}


@pytest.mark.parametrize("junk", [{}, {"toxic": 10}, {"poor": 200, "toxic": 10}])
def test_all_clean_text_stays_however_little_else_there_is(spark, junk):
    texts = {"clean": "plain words here", "poor": "buy cheap stuff", "toxic": "nasty rude talk"}
    domains = ["clean"] * 400 + [d for d, n in junk.items() for _ in range(n)]
    rows = spark.createDataFrame([(i, f"{texts[d]} w{i}") for i, d in enumerate(domains)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(domains)), "doc_id long, domain string")
    found = mixing.mixed(rows, labels, whole="clean").join(labels, "doc_id")
    taken = {row["domain"]: row["rate"] for row in found.groupBy("domain").agg(F.sum("rate").alias("rate")).collect()}
    assert found.where("domain = 'clean' AND copies = 0").isEmpty()
    for domain in junk:
        limit = mixing.TARGETS[domain] * sum(taken.values())
        assert taken[domain] == pytest.approx(min(junk[domain], limit), rel=0.1)


def test_without_usable_labels_every_document_stays(docs):
    for labels in ([], [(-1, "clean"), (-2, "toxic")]):
        found = mixing.mixed(docs, docs.sparkSession.createDataFrame(labels, "doc_id long, domain string"))
        assert found.count() == len(TEXTS) and found.where("rate != 1 OR copies != 1").isEmpty()


def test_clashing_columns_stay(docs):
    taken = ["_runs", "runs", "row", "id", "_source", "_found", "found", "max_word_length"]
    odd = docs.withColumns({c: F.lit("own") for c in taken})
    for found, replaced in ((lines.without_repeated_lines(odd), set()), (quality.judged(odd), {"max_word_length"}), (language.identified(odd), set())):
        assert found.where(" OR ".join(f"`{c}` != 'own'" for c in taken if c not in replaced)).isEmpty() and found.count() == len(TEXTS)
