"""Grouping spelling variants of words by sorted rotations.

A word with an end mark has as many rotations as characters. Each rotation is
cut before its last character, the one that an edit would change. Sorted by what
is left, words that differ by one replaced character lie side by side, and so
does a word that lacks the character altogether, whose whole rotation equals the
rest. So one sort brings together all words one edit apart, and a scan of each
group finds a word's neighbours without writing out pairs. A group holds a word
for each character of the alphabet at most, however frequent words are.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm.components import kept

#: Maximal runs of Latin letters.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Ends a word in its rotations; it can't be part of one.
MARK = "\0"
MIN_CHARS, MIN_COUNT = 6, 5
#: A word's form occurs at least so many times as often.
RATIO = 5


def words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, word``: a row for each run of letters in the whole texts, A-Z lower-cased. A null text has none."""
    lower = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def counted(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough; ``occurrences`` has a row per occurrence."""
    long = occurrences.where(F.char_length("word") >= min_chars)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def rotations(vocabulary: DataFrame) -> DataFrame:
    """``word, n, rest, whole, short``: rotations of each word, without the last character or whole.

    ``short`` marks the rotations that may meet a word with that character left
    out. Of equal characters in a row only the first has it, as leaving out any
    of them gives the same word.
    """
    size = F.char_length("word")
    before, after = F.substring("word", F.lit(1), F.col("i")), F.substring("word", F.col("i") + 1, size)
    cut = vocabulary.withColumn("i", F.explode(F.sequence(F.lit(0), size)))
    edited = F.substring("word", F.col("i") + 1, F.lit(1))
    without = cut.where(F.col("i") < size).select(
        "word", "n", F.concat(F.substring("word", F.col("i") + 2, size), F.lit(MARK), before).alias("rest"),
        F.lit(False).alias("whole"), ((F.col("i") == 0) | (edited != F.substring("word", F.col("i"), F.lit(1)))).alias("short"),
    )
    return without.union(cut.select("word", "n", F.concat(after, F.lit(MARK), before), F.lit(True), F.lit(False)))


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one edit apart, and ``(-n, word)`` of the most frequent one.

    Among equally frequent words the smallest is best. Words without a neighbour
    have no row.
    """
    group = Window.partitionBy("rest")
    ranked = group.orderBy("whole", "rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rotations(vocabulary).withColumn("rank", F.struct((-F.col("n")).alias("less"), "word"))
    scanned = rows.select(
        "*",
        F.sum(F.when(~F.col("whole"), 1)).over(group).alias("edited"),
        F.sum(F.when(F.col("short"), 1)).over(group).alias("longer"),
        F.min(F.when(F.col("short"), F.col("rank"))).over(group).alias("best_longer"),
        F.min(F.when(F.col("whole"), F.col("rank"))).over(group).alias("shorter"),
        F.nth_value("rank", 1).over(ranked).alias("first"),
        F.nth_value(F.when(~F.col("whole"), F.col("rank")), 2).over(ranked).alias("second"),
    )
    shorter = F.when(F.col("short"), F.col("shorter"))
    replaced = F.when(F.col("first") == F.col("rank"), F.col("second")).otherwise(F.col("first"))
    near = F.when(F.col("whole"), F.coalesce("longer", F.lit(0))).otherwise(F.col("edited") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(F.col("whole"), F.col("best_longer")).otherwise(F.least(replaced, shorter))
    found = scanned.select("word", near.alias("near"), best.alias("best")).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame, longest: int) -> DataFrame:
    """``word, root``: where the links ``word, form`` of each word end; ``longest`` links make up a chain at most."""
    links = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = kept(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return links


def variants(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``vocabulary`` (``word, n``).

    A word's form is the most frequent word that is one inserted, deleted or
    replaced character away, if it occurs ``ratio`` times as often at least;
    the root is the form's form, and so on. Words must be distinct, not null, and
    without a zero character, as :func:`counted` gives them; any length will do.
    An empty vocabulary gives no rows, and further columns are left out.
    """
    vocabulary = kept(vocabulary.select("word", "n"))
    best = -F.col("best.less")
    is_form = best >= ratio * F.col("n")
    found = kept(vocabulary.join(neighbours(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, best).alias("form_n"),
    ))
    # Every link multiplies the count, so a chain is short.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    ends = roots(found.where("form IS NOT NULL"), int(math.log(most, ratio)) + 1)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
