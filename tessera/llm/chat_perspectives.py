"""Render a dialogue once from the view of each participant.

In a participant's rendering, that speaker is the assistant and everyone else a
named user, so a conversation of n people gives n training examples.  The mask
marks the characters that the assistant wrote, the only ones to learn from.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers per rendered part, which bounds the length of one example.
PART_TURNS = 256
#: The speaker whose turns frame a dialogue and who takes no view.
SYSTEM = "system"
TURN_END = "<|end|>\n"


def _plain(text: Column) -> Column:
    r"""``text`` with a backslash inside everything that reads as an end of a turn mark.

    ``<|`` becomes ``<\|`` and ``|>`` becomes ``|\>``.  Marks that have backslashes
    already get one more, so removing one gives the text back.
    """
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _header(message: Column) -> Column:
    name = F.when(message["role"] == "user", F.concat(F.lit(" name="), _plain(message["name"])))
    return F.concat(F.lit("<|"), message["role"], F.coalesce(name, F.lit("")), F.lit("|>\n"))


def _spans(messages: Column) -> Column:
    """Character ranges of the assistant's words in the rendered text."""
    span = "array<struct<from:int,until:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def add(acc, m):
        begin = acc["at"] + F.length(_header(m))
        end = begin + F.length(m["text"])
        own = F.when(m["role"] == "assistant", F.array(
            F.struct(begin.alias("from"), end.alias("until")))).otherwise(F.array().cast(span))
        return F.struct((end + len(TURN_END)).alias("at"), F.concat(acc["spans"], own).alias("spans"))
    return F.aggregate(messages, start, add, lambda acc: acc["spans"])


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part.

    ``turns`` has ``conv_id, turn, role, text``, where ``role`` names the speaker;
    other columns are ignored.  Returns ``conv_id, speaker, part, text`` and
    ``trained``, the character ranges that the speaker wrote.  A conversation
    is cut into parts of ``part_turns`` turn numbers; a speaker who is silent in
    a part still gets it, with an empty mask.  The system turns that open the
    conversation stand at the head of every part.  Turn marks in texts and names
    are escaped, so what a speaker wrote never opens or ends a turn.

    Turns with equal numbers are ordered by speaker and text, and a turn repeated
    in full counts once.  Turns without a number come first.  A turn without a
    conversation is a dialogue of its own.  An unnamed speaker is the user
    "unknown".  A conversation with only system turns has no view and no row.
    """
    speaker = F.coalesce("role", F.lit("unknown"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = turns.select(
        "conv_id", F.coalesce(alone, F.lit(0)).alias("alone"), "turn", speaker.alias("speaker"),
        _plain(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"))
    parts = rows.groupBy("conv_id", "alone", "part").agg(F.array_sort(F.collect_set(
        F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), F.col("speaker").alias("name"),
                 "text"))).alias("said"))
    # the system turns before anyone else speaks
    others = F.array_position(F.transform("said", lambda m: m["name"] != SYSTEM), True).cast("int")
    opening = F.when(others > 0, F.slice("said", F.lit(1), others - 1)).otherwise(F.col("said"))
    heads = (parts.filter(F.get("said", F.lit(0))["name"] == SYSTEM)
             .select("conv_id", "alone", "part", opening.alias("opening")))
    first = parts.groupBy("conv_id", "alone").agg(F.min("part").alias("part"))
    heads = heads.join(first, (heads.conv_id.eqNullSafe(first.conv_id)) & (heads.alone == first.alone)
                       & (heads.part == first.part)).select(
        heads.conv_id.alias("h"), heads.alone.alias("b"), heads.part.alias("first"), "opening")
    parts = parts.join(heads, F.col("conv_id").eqNullSafe(F.col("h")) & (F.col("alone") == F.col("b"))
                       & (F.col("part") > F.col("first")), "left").withColumn(
        "said", F.when(F.col("opening").isNull(), F.col("said")).otherwise(F.concat("opening", "said")))
    views = (rows.filter(F.col("speaker") != SYSTEM).select(
        F.col("conv_id").alias("c"), F.col("alone").alias("a"), "speaker").distinct())
    both = parts.join(views, F.col("conv_id").eqNullSafe(F.col("c"))
                      & (F.col("alone") == F.col("a")))

    def role(m: Column) -> Column:
        return (F.when(m["name"] == F.col("speaker"), "assistant")
                .when(m["name"] == SYSTEM, SYSTEM).otherwise("user"))
    both = both.select("conv_id", "speaker", "part", F.transform("said", lambda m: F.struct(
        role(m).alias("role"), m["name"].alias("name"), m["text"].alias("text"))).alias("messages"))
    text = F.array_join(F.transform("messages", lambda m: F.concat(
        _header(m), m["text"], F.lit(TURN_END))), "")
    return both.select("conv_id", "speaker", "part", text.alias("text"),
                       _spans(F.col("messages")).alias("trained"))
