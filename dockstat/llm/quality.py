"""Quality rules whose limits adapt to the language and the source of a text.

Every text gets a few measures. Quantile sketches of each measure are built
per language and source; as they merge, the same sketches also describe a
whole language. A group's quartiles are drawn towards those of its language, the
more so the fewer documents it has.
A limit lies beyond the upper quartile by a multiple of the spread, so an even
group loses nothing, however its level differs from other groups. Texts are
then joined with the limits of their group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm.components import kept
from dockstat.llm.lines import SPACES
from dockstat.sources.tables import read_table

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
#: The language counts as much as so many documents of the group.
LANGUAGE_WEIGHT = 200
#: Spreads between the upper quartile and the limit.
FENCE = 4.0
#: Measures, and the least spread that each is given. Most texts repeat nothing, so the last two set the limits on repeats:
#: a tenth at least, half of what the base rule allows.
MEASURES = {"word_length": 0.5, "symbol_share": 0.02, "dup_line_share": 0.025, "repeat_share": 0.025}


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of ``size`` words found twice or more."""

    def from_windows(hashes: Column) -> Column:
        def covered(ordered: Column) -> Column:
            again = F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"]) | (F.get(ordered, i + 1)["h"] == w["h"]))
            starts = F.sort_array(F.transform(again, lambda w: w["i"]))
            return let(starts, lambda s: F.aggregate(
                F.transform(s, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(s, i + 1) - p, F.lit(size)))), F.lit(0), lambda a, b: a + b
            ))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, covered))

    def from_words(hashed: Column) -> Column:
        last = F.size(hashed) - size
        windows = F.transform(F.slice(hashed, 1, last + 1), lambda h, i: F.xxhash64(h, *(F.get(hashed, i + k) for k in range(1, size))))
        return F.when(last < 1, 0).otherwise(let(windows, from_windows))

    return let(F.transform(words, lambda w: F.xxhash64(w)), from_words)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of a text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeat"))),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": let(lines, lambda own: F.struct(F.size(own).alias("n"), (F.size(own) - F.size(F.array_distinct(own))).alias("dup"))),
    }
    return counts


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts and shares that the rules judge; columns of these names are replaced."""
    counts = text_measures(F.col(text_col))
    words = F.greatest("n_words", F.lit(1))
    return (
        docs.withColumns(counts)
        .withColumns({"n_repeat_words": F.col("n_words.repeat").cast("long"), "n_dup_lines": F.col("n_lines.dup").cast("long")})
        .withColumns({**{c: F.col(f"{c}.n").cast("long") for c in ("n_words", "n_lines")}, **{c: F.col(c).cast("long") for c in ("word_chars", "n_symbols")}})
        .withColumns({
            "word_length": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words,
        })
    )


def limits(rows: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Upper limit of every measure for each ``(language, source)``, nulls being a group of their own."""
    quantile = F.kll_sketch_get_quantile_double
    own = rows.groupBy(language, source).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    whole = own.groupBy(F.col(language).alias("_language")).agg(*(F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES))

    def limit(measure: str, floor: float) -> Column:
        own_share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
        low, high = (own_share * quantile(measure, F.lit(q)) + (1 - own_share) * quantile(f"_{measure}", F.lit(q)) for q in (0.25, 0.75))
        return (high + FENCE * F.greatest(high - low, F.lit(floor))).alias(f"max_{measure}")

    joined = own.join(whole, own[language].eqNullSafe(whole["_language"]))
    return joined.select(F.col(language).alias("_language"), F.col(source).alias("_source"), *(limit(m, floor) for m, floor in MEASURES.items()))


def judged(docs: DataFrame, text_col: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Every row without its text, with its counts, ``base_failed`` and ``kept``.

    The base rule drops texts of under ten words, and those in which over a
    fifth of the words lie in repeated windows. The others stay if no measure
    is over the limit of their group. Columns named as a result are replaced,
    others stay. Repeated rows count as often, texts are read whole however long,
    null and empty ones fail the base rule, and an empty table gives no rows.
    """
    results = [f"max_{m}" for m in MEASURES]
    rows = kept(measured(docs, text_col).drop(text_col, "base_failed", "kept", *results))
    within = reduce(lambda a, b: a & b, (F.col(m) <= F.col(f"max_{m}") for m in MEASURES))
    bounds = limits(rows, language, source)
    return (
        rows.join(bounds, rows[language].eqNullSafe(bounds["_language"]) & rows[source].eqNullSafe(bounds["_source"]))
        .select(*(rows[c] for c in rows.columns), *(bounds[c] for c in results))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & within)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source", *(f"max_{m}" for m in MEASURES)
    )
