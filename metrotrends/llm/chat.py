"""Final chat transcripts from an event log, rendered with a reversible template.

A log holds, per conversation and in order of ``seq``, the events of each
message: ``delta`` appends streamed text, ``edit`` replaces what the message
says, ``regenerate`` drops it and starts again. Folding the events gives the
final messages. All work is column expressions, and messages are folded
before conversations, so that only the finished transcript meets in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# A line break inside a role, which would otherwise end the header.
BREAK = "<|br|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ... so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, message, role, text) of a log of (conv_id, seq, message, kind, role, text).

    What an edit or a regeneration replaced is dropped before texts are
    gathered. Null texts count as empty. A message whose last draft has no
    text stays, with an empty text.
    """
    history = Window.partitionBy("conv_id", "message")
    reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(history)
    live = events.withColumn("reset", reset).filter(F.col("reset").isNull() | (F.col("seq") >= F.col("reset")))
    parts = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message").agg(F.max("role").alias("role"), F.array_join(parts["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One transcript per conversation, with the spans (0-based, end exclusive) that training's loss covers.

    The mask covers exactly the escaped text of each assistant message. A null
    role is written as an empty one.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.col("text"))
    rows = messages.select("conv_id", "message", (F.col("role") == "assistant").alias("learn"), head.alias("head"), body.alias("body"))
    rows = rows.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    so_far = Window.partitionBy("conv_id").orderBy("message")
    rows = rows.withColumn("at", F.sum(F.char_length("turn").cast("long")).over(so_far) - F.char_length("turn") + F.char_length("head"))
    span = F.when(F.col("learn"), F.struct(F.col("at").alias("start"), (F.col("at") + F.char_length("body")).alias("end")))
    turns = F.sort_array(F.collect_list(F.struct("message", "turn")))
    return rows.groupBy("conv_id").agg(F.array_join(turns["turn"], "").alias("formatted"),
                                       F.sort_array(F.collect_list(span)).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and loss text recovered from the transcripts alone, as counts and digests."""
    pieces = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda x: x != "")
    cut = F.transform(pieces, lambda x: F.split(F.substr(x, F.lit(len(START) + 1)), "\n", 2))
    turn = lambda x: F.concat(unescape(F.replace(x[0], F.lit(BREAK), F.lit("\n"))), F.lit("\n"), unescape(x[1]), F.lit("\n"))
    masked = F.transform("loss_spans", lambda s: unescape(F.substr(
        "formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    rows = formatted.select("conv_id", "formatted", F.transform(cut, turn).alias("turns"), F.array_join(masked, "").alias("loss"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join("turns", "")).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold, render and read back every conversation of an event log. An empty log gives no rows."""
    return read_back(render(fold_events(events)))
