"""Rebuild conversations from an event log and format them for training.

The log holds what a chat service streams: starts of messages, pieces of their
text, edits and regenerations. Each conversation is put in order and folded into
its final messages, which are then written with turn markers and a loss mask.

Control strings inside texts are escaped: one backslash is put between `<` and `|`,
after any that are there. So no text can open or close a turn, and removing one
backslash restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import session

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: These events replace all text that a message had before.
RESETS = ("start", "edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of an event log.

    Columns: conv_id, seq, turn, kind, role, text. `start`, `edit` and `regenerate`
    replace a message's text by their own, `delta` appends. The latest role counts.
    Repeated events count once, null texts add nothing, and events without a turn or
    sequence number are ignored.
    """
    session.configure(events.sparkSession)
    known = events.filter("turn IS NOT NULL AND seq IS NOT NULL")
    grouped = known.groupBy("conv_id", "turn").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).alias("reset"),
        F.sort_array(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"),
    )
    live = F.filter("parts", lambda p: F.col("reset").isNull() | (p.seq >= F.col("reset")))
    text = F.array_join(F.transform(live, lambda p: p.text), "")
    return grouped.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, the `formatted` text, and its `segments`.

    Segments are pieces of the formatted text in order; `loss` marks those to train
    on, which are the texts of assistant messages. A null conversation id is a
    conversation of its own. Line breaks in roles become spaces.
    """
    role = escape(F.regexp_replace("role", "\n", " "))
    parts = F.array(
        F.struct(F.concat(F.lit(OPEN), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
    )
    messages = fold_events(events).select("conv_id", F.struct("turn", parts.alias("parts")).alias("m"))
    ordered = F.sort_array(F.collect_list("m"))
    segments = messages.groupBy("conv_id").agg(F.flatten(F.transform(ordered, lambda m: m.parts)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Roles and texts, read back from a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        body = F.substr(x, F.length(role) + 2, F.length(x) - F.length(role) - 1 - len(CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
