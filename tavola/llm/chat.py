"""Training text of conversations, rebuilt from their event logs.

Chat services log a message as it came about: streamed pieces, later edits, answers that
were thrown away and made again. The log is folded into the final messages, and these
are written with marks for their roles and with control strings escaped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<s>", "</s>"
#: Strings that steer a chat model. Inside texts, a backslash after the first sign breaks them.
CONTROL_STRINGS = [START, END, "[INST]", "[/INST]"]
#: Events: `delta` goes on where the text ends, `edit` puts a new text in its place, and
#: `regenerate` throws the text away and starts anew with its own.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """`text` without control strings; `unescape` gives the text back."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for s in CONTROL_STRINGS:
        text = F.replace(text, F.lit(s), F.lit(f"{s[0]}\\{s[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log: `conv_id, message, role, text`.

    `events` has `conv_id`, `message` (the message's number in its conversation), `seq`
    (the order of events), `event`, `role` and `text`. A message's text is that of its
    last edit or regeneration and of all deltas since, or of all deltas. The first role
    that is not null counts. Null texts are empty, unknown events count as deltas.
    Events that are equal in all columns count once.
    """
    event = F.struct("seq", "event", "text", "role")
    log = (events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log")))
    begins = lambda e: F.coalesce(e["event"].isin(EDIT, REGENERATE), F.lit(False))
    last = F.array_max(F.transform("log", lambda e, i: F.when(begins(e), i).otherwise(0)))
    return log.select(
        "conv_id", "message",
        F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"].alias("role"),
        F.array_join(F.transform(F.slice("log", last + 1, F.size("log")),
                                 lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """Each conversation's training text as `segments` (text, in_loss), in order.

    Joined, the segments are the formatted text. A turn is a start mark, the role, a line
    feed, the text and an end mark; role and text are escaped, and so is a line feed in a
    role. Only the texts of the role `learn` are in the loss. A null role is empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\\n"))
    turn = F.struct("message", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                    escape(F.coalesce("text", F.lit(""))).alias("body"),
                    F.coalesce(F.col("role") == learn, F.lit(False)).alias("in_loss"))
    piece = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
                piece(t["head"], F.lit(False)), piece(t["body"], t["in_loss"]),
                piece(F.lit(END), F.lit(False))))).alias("segments")))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation of an event log: `conv_id, segments` (see `render`)."""
    return render(fold_events(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turn count, lengths and digests of formatted conversations, read from their segments.

    `turns_sha256` covers role, line feed, text and line feed of each turn; `loss_sha256`
    covers the text in the loss.
    """
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    # A turn's text follows the first line feed that is not escaped.
    head = r"(?s)^" + re.escape(START) + r"((?:[^\\\n]|\\.)*+)\n(.*)$"
    turns = F.slice(F.split(F.col("formatted"), re.escape(END)), 1,
                    F.size(F.split(F.col("formatted"), re.escape(END))) - 1)
    plain = F.array_join(F.transform("turns", lambda t: F.concat(
        unescape(F.regexp_extract(t, head, 1)), F.lit("\n"),
        unescape(F.regexp_extract(t, head, 2)), F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]),
                                    lambda s: unescape(s["text"])), "")
    return (formatted.withColumn("formatted", text).withColumn("turns", turns)
            .withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(plain, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
