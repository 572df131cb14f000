"""Chat formatting with every participant in turn as the assistant.

A dialogue of many speakers is rendered once per speaker: that speaker's
messages become the assistant's, all others those of named users, and only the
assistant's words are marked for training. System messages stay what they are.

Long dialogues are rendered in parts, so no task has to hold one as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstat.llm.components import kept
from dockstat.llm.quality import let
from dockstat.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
#: Turn numbers that a part spans. A part with over twice as many messages, by repeated or missing numbers, is cut into slices of so many.
PART_TURNS = 2048
ORDER = ["conv_id", "part", "turn", "speaker", "content"]


def in_parts(messages: DataFrame) -> DataFrame:
    """Add ``part`` and ``slice``, which together bound the messages of a part and follow their order."""
    parts = messages.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**62)))
    large = (
        parts.groupBy("conv_id", "part").count().where(F.col("count") > 2 * PART_TURNS)
        .select(F.col("conv_id").alias("c"), F.col("part").alias("p"))
    )
    same = parts["conv_id"].eqNullSafe(large["c"]) & (parts["part"] == large["p"])
    return parts.join(large, same, "left_anti").withColumn("slice", F.lit(0).cast("long")).union(in_slices(parts.join(large, same, "left_semi")))


def in_slices(parts: DataFrame) -> DataFrame:
    """Add ``slice``: each ``PART_TURNS`` messages of a part, in order, have the same number.

    All messages are sorted in ranges, a task each. How many messages of a part
    lie in earlier ranges is counted per range, so no task holds a whole part.
    """
    rows = kept(parts.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("place", F.monotonically_increasing_id()))
    rows = rows.withColumn("range", F.shiftright("place", 33))
    ranges = rows.groupBy("conv_id", "part", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id", "part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"), F.col("range").alias("r"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    same = rows["conv_id"].eqNullSafe(ranges["c"]) & (rows["part"] == ranges["p"]) & (rows["range"] == ranges["r"])
    return rows.join(ranges, same).select(*parts.columns, F.floor((F.col("place") + F.col("shift")) / PART_TURNS).alias("slice"))


def unmarked(text: Column) -> Column:
    """``text`` with its chat marks broken up by a space."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def rendered(messages: Column, speaker: Column) -> Column:
    """``text`` and ``masks`` of a message array from one speaker's perspective.

    A mask is the character range of an assistant's message with its end mark.
    """

    def piece(m: Column) -> Column:
        own = F.coalesce(m["speaker"] == speaker, F.lit(False))
        name = F.when(own, "assistant").when(m["speaker"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), unmarked(F.regexp_replace(m["speaker"], r"\s+", " "))), F.lit(""))))
        return F.struct(F.concat(F.lit(OPEN), name, F.lit("\n")).alias("head"), F.concat(m["content"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def step(done: Column, p: Column) -> Column:
        start = done["end"] + F.length(p["head"])
        end = start + F.length(p["body"])
        mask = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("end"), F.when(p["own"], F.concat(done["masks"], mask)).otherwise(done["masks"]).alias("masks"))

    def joined(pieces: Column) -> Column:
        none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))
        text = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
        return F.struct(text.alias("text"), F.aggregate(pieces, none, step)["masks"].alias("masks"))

    return let(F.transform(messages, piece), joined)


def perspectives(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation, speaker and part: ``conv_id, speaker, part, slice, n_messages, text, masks``.

    Messages follow their turn number; equal numbers are ordered by speaker and
    text, and messages without one come last. Repeated rows stay. A dialogue comes
    whole up to ``PART_TURNS`` turns. Longer ones come in parts, each with
    neighbouring messages and for the speakers who speak in it. A null text
    is an empty message. A null speaker is a user without a name and has no
    perspective, nor has the system, so a conversation of system messages only
    gives no row. A chat mark inside a message or a name is broken up by a space,
    and a name is kept on one line, so neither can open a turn. Columns that
    aren't named don't matter.
    """
    messages = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"), unmarked(F.coalesce(F.col(text_col), F.lit(""))).alias("content")
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(2**62)).alias("turn"), "speaker", "content")))
    parts = in_parts(messages).groupBy("conv_id", "part", "slice").agg(ordered.alias("messages"))
    speakers = F.array_distinct(F.filter(F.col("messages.speaker"), lambda s: s.isNotNull() & (s != SYSTEM)))
    return (
        parts.withColumn("speaker", F.explode(speakers))
        .withColumn("view", rendered(F.col("messages"), F.col("speaker")))
        .select("conv_id", "speaker", "part", "slice", F.size("messages").alias("n_messages"), "view.text", "view.masks")
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored conversation from the perspective of each of its speakers."""
    return perspectives(read_table(spark, data_dir, "conversations"))
