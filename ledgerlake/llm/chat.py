"""Training samples from dialogues, seen by each of their speakers in turn.

For every speaker the dialogue is rendered once with that speaker's turns as the
assistant's and all others as named users. Only the assistant's words are learnt,
so each sample comes with the spans of text that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import numbered, written

#: A dialogue is rendered in windows of this many turns, as a model reads it.
#: So no row holds more than one window, however long a dialogue is.
WINDOW_TURNS = 256
#: A later window starts with so many turns of the one before, so that its first
#: replies have their questions.
CONTEXT_TURNS = 16
#: Turns of this role instruct the assistant whoever that is; it isn't a speaker.
INSTRUCTIONS = "system"
START, END = "<|turn|>", "<|end|>"


def plain(text: Column) -> Column:
    """The text with its markers taken apart, so that what someone wrote can't
    pass for a turn of its own."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _in_windows(said: DataFrame, window_turns: int, context_turns: int) -> DataFrame:
    """(conv_id, part, place, role, text, context) for every turn in each window
    that shows it: its own, and as context those that it leads up to or instructs.

    Turns are counted in one global order, so a long dialogue is spread over tasks.
    """
    lined = numbered(said, "conv_id", "turn", "role", "text", name="place")
    ends = lined.groupBy("conv_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))

    def part(place: Column) -> Column:
        return F.floor(place / window_turns)

    at = F.col("place") - F.col("first")
    placed = written(lined.join(ends, "conv_id").select(
        "conv_id", part(at).alias("own"), part(at + context_turns).alias("until"),
        part(F.col("last") - F.col("first")).alias("end"), at.alias("place"), "role", "text"), "placed-turns")
    shown = placed.withColumn("part", F.explode(F.sequence("own", F.least("until", "end"))))
    # The last instructions of a window hold up to the next window that has some.
    following = F.lead("own").over(Window.partitionBy("conv_id").orderBy("own"))
    told = (placed.where((F.col("role") == INSTRUCTIONS) & (F.col("own") < F.col("end"))).groupBy("conv_id", "own")
            .agg(F.max(F.struct("place", "until", "end", "role", "text")).alias("t"))
            .select("conv_id", "own", "t.*", F.coalesce(following, "t.end").alias("stop"))
            .where("until < stop").withColumn("part", F.explode(F.sequence(F.col("until") + 1, "stop"))))
    names = ["conv_id", "part", "place", "role", "text", (F.col("part") > F.col("own")).alias("context")]
    return shown.select(names).union(told.select(names))


def perspectives(turns: DataFrame, window_turns: int = WINDOW_TURNS, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """(conv_id, part, speaker, text, learn) for every dialogue, window of turns
    and speaker in it, from rows of (conv_id, turn, role, text).

    ``learn`` holds the [start, stop) character spans of the speaker's own words
    and turn ends in ``text``. Turns are sorted by number, then role and text;
    rows repeated in all four columns count once. A dialogue's windows hold
    ``window_turns`` turns each, whatever their numbers. Those after the first
    begin with the latest instructions and the last ``context_turns`` turns
    before them, which aren't learnt again. Markers in a text or name are broken up
    by a space, white space in a name is a single space. A null role is the speaker
    ``unknown``, a null text is empty. A turn without a number can't be placed
    and becomes a window of its own (part null). A window with instructions only
    has no speaker and gives no sample. Turns with a null conv_id form dialogues
    of their own, like those without a number.
    """
    said = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).distinct()
    placed = F.col("turn").isNotNull() & F.col("conv_id").isNotNull()
    none = F.lit(None).cast("bigint")
    alone = said.where(~placed).select("conv_id", none.alias("part"), none.alias("place"), "role", "text",
                                       F.lit(False).alias("context"), F.xxhash64("turn", "role", "text").alias("_alone"))
    windows = (_in_windows(said.where(placed), window_turns, context_turns).withColumn("_alone", none).union(alone)
               .groupBy("conv_id", "part", "_alone")
               .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", "context"))).alias("turns")))
    speakers = F.array_distinct(F.transform(
        F.filter("turns", lambda t: ~t.context & (t.role != INSTRUCTIONS)), lambda t: t.role))
    views = windows.select("conv_id", "part", "turns", F.explode(speakers).alias("speaker"))

    def piece(t: Column) -> Column:
        own = t.role == F.col("speaker")
        name = (F.when(own, "assistant").when(t.role == INSTRUCTIONS, INSTRUCTIONS)
                .otherwise(F.concat(F.lit("user name="), F.regexp_replace(plain(t.role), r"\s+", " "))))
        return F.struct(F.concat(F.lit(START), name, F.lit("\n")).alias("head"),
                        F.concat(plain(t.text), F.lit(END)).alias("body"), (own & ~t.context).alias("own"))

    def size(p: Column) -> Column:
        return F.length(p.head) + F.length(p.body) + 1

    # Where each piece starts: the sizes of all before it.
    starts = F.transform("pieces", lambda _, i: F.aggregate(
        F.slice("pieces", F.lit(1), i), F.lit(0), lambda total, p: total + size(p)))
    spans = F.filter(F.transform(F.arrays_zip("pieces", "starts"), lambda z: F.struct(
        (z.starts + F.length(z.pieces.head)).alias("start"),
        (z.starts + F.length(z.pieces.head) + F.length(z.pieces.body)).alias("stop"),
        z.pieces.own.alias("own"))), lambda s: s.own)
    return (views.withColumn("pieces", F.transform("turns", piece)).withColumn("starts", starts)
            .select("conv_id", "part", "speaker",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body, F.lit("\n"))), "").alias("text"),
                    F.transform(spans, lambda s: F.struct(s.start, s.stop)).alias("learn")))
