"""Rebuild conversations from event logs and format them for training.

A chat service logs events, not messages: text arrives in streamed deltas, a
user edits what was sent, a reply is regenerated.  ``fold_events`` replays the
log of each message in sequence order and keeps its final text;
``format_conversations`` renders the messages with turn marks and says which
characters count for the training loss.

Marks cannot be forged from inside a text: ``\\`` becomes ``\\\\`` and ``<|``
becomes ``<\\|``, so a mark only ever stands where the template put it, and
``read_turns`` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|message|>", "<|end|>"
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """``text`` with nothing in it that could read as a turn mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message_id, first_seq, role, text``: each message's final state.

    ``events`` has ``conv_id, message_id, seq, role, kind, text``.  A ``delta``
    appends its text, an ``edit`` replaces the text so far, and ``regenerate``
    discards it.  Other or null kinds count as deltas, null texts and roles as
    empty.  Events of one message with equal ``seq`` apply resets first, then
    texts in order.  The role is that of the first event.
    """
    resets = F.coalesce(F.col("kind").isin(EDIT, REGENERATE), F.lit(False))
    entry = F.struct(
        "seq",
        (~resets).alias("appends"),
        F.when(F.col("kind") == REGENERATE, "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    )
    folded = (
        events.select("conv_id", "message_id", "seq", "role", entry.alias("entry"), resets.alias("resets"))
        .groupBy("conv_id", "message_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min(F.struct("seq", F.coalesce("role", F.lit("")).alias("role")))["role"].alias("role"),
            F.max(F.when(F.col("resets"), F.col("entry"))).alias("last_reset"),
            F.collect_list("entry").alias("log"),
        )
    )
    live = F.filter("log", lambda e: F.col("last_reset").isNull() | (e >= F.col("last_reset")))
    text = F.array_join(F.transform(F.array_sort(live), lambda e: e["text"]), "")
    return folded.select("conv_id", "message_id", "first_seq", "role", text.alias("text"))


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments``: one training text per conversation.

    ``messages`` is the output of ``fold_events``; they are ordered by
    ``first_seq``, then ``message_id``.  ``segments`` cuts ``formatted`` into
    consecutive parts of ``text`` and ``loss``; only the texts of the role
    ``learn_from`` carry loss.  A conversation is one row however many
    messages it has, so only folded messages, not events, meet in one task.
    """
    turn = F.struct(
        "first_seq",
        "message_id",
        F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY)).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == learn_from).alias("learn"),
    )

    def parts(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        no = F.lit(False)
        return F.array(part(t["head"], no), part(t["body"], t["learn"]), part(F.lit(END), no))

    return (
        messages.select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def turn_count(formatted: Column) -> Column:
    """Number of turns in a formatted conversation."""
    marks = F.length(formatted) - F.length(F.replace(formatted, F.lit(END), F.lit("")))
    return (marks / len(END)).cast("bigint")


def read_turns(formatted: Column) -> Column:
    """The conversation read back: role, newline, text, newline for each turn."""
    plain = F.replace(formatted, F.lit(START), F.lit(""))
    for mark in (BODY, END):
        plain = F.replace(plain, F.lit(mark), F.lit("\n"))
    return unescape(plain)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def digest_conversations(events: DataFrame) -> DataFrame:
    """Format the logged conversations and fingerprint what can be read back.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``, all taken from the formatted output, plus the output.
    """
    formatted = format_conversations(fold_events(events))
    loss = formatted.select("*", loss_text(F.col("segments")).alias("_loss"))
    return loss.select(
        "conv_id",
        turn_count(F.col("formatted")).alias("n_turns"),
        F.sha2(read_turns(F.col("formatted")), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "formatted",
    )
