"""Chat conversations as training text, with one example for every reply.

A turn is written as ``<s>[INST]role[/INST]text</s>``.  These control strings
are escaped where they occur inside a role or a text, so the formatted text can
be read back exactly.  Every assistant turn is an example of its own: all turns
before it are context, and only that reply is trained on.  An example is a
prefix of its conversation's text, so it is kept as its end and the place of
its reply; long conversations thus do not copy their beginnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with every backslash doubled and one put inside each control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"([<\[])(?=/?(?:s>|INST\]))", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, text, replies`` from rows ``conv_id, turn, role, text``.

    Turns go by number, then role and text; a null role or text is empty, and
    rows without a conversation id form one conversation.  ``replies`` lists
    the start and length of each assistant text, in characters from 0, as they
    stand in ``text``.  A conversation is one row, so it must fit a task."""
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(ROLE_END)).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == TRAINED_ROLE).alias("trained"),
    ))
    # One pass over the turns: the place that is reached, and the replies so far.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("replies"))

    def step(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["head"])
        length = F.length(t["body"])
        reply = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct(
            (begin + length + len(CLOSE)).alias("at"),
            F.when(t["trained"], F.concat(done["replies"], reply)).otherwise(done["replies"]).alias("replies"),
        )

    return whole.select("conv_id", written.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("turns", start, step, lambda done: done["replies"]).alias("replies"),
    )


def reply_examples(formatted: DataFrame) -> DataFrame:
    """A row for every assistant turn: ``conv_id, example, example_end,
    reply_start, reply_length, reply``.  The example's text is the first
    ``example_end`` characters of the conversation's, and its loss mask covers
    the reply alone."""
    replies = F.transform("replies", lambda r: F.struct(
        r["start"].alias("start"), r["length"].alias("length"),
        F.substring(F.col("text"), r["start"] + 1, r["length"]).alias("reply"),
    ))
    return formatted.select("conv_id", F.posexplode(replies).alias("example", "r")).select(
        "conv_id", "example", (F.col("r.start") + F.col("r.length") + len(CLOSE)).alias("example_end"),
        F.col("r.start").alias("reply_start"), F.col("r.length").alias("reply_length"), "r.reply",
    )


def example_texts(formatted: DataFrame) -> DataFrame:
    """The examples written out: ``conv_id, example, text, reply_start, reply_length``.

    ``text`` is all that a trainer reads, and its loss mask covers ``reply_length``
    characters from ``reply_start``.  Every example repeats its context, so long
    conversations take much more room than in :func:`reply_examples`."""
    replies = formatted.select("conv_id", "text", F.posexplode("replies").alias("example", "r"))
    end = F.col("r.start") + F.col("r.length") + len(CLOSE)
    return replies.select("conv_id", "example", F.substring("text", F.lit(1), end).alias("text"),
                          F.col("r.start").alias("reply_start"), F.col("r.length").alias("reply_length"))


def read_turns(text: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation, in order."""
    parts = F.filter(F.split(text, CLOSE), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), ROLE_END, 1)).alias("role"),
        unescaped(F.substring(p, F.locate(ROLE_END, p) + len(ROLE_END), 2**31 - 1)).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations: their turns, and
    the text under the loss masks of their examples."""
    formatted = format_conversations(turns)
    read = formatted.select(F.col("conv_id"), read_turns(F.col("text")).alias("turns"),
                            F.length("text").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = (
        reply_examples(formatted).groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"))
        .select(F.col("conv_id").alias("__conv"),
                unescaped(F.array_join(F.transform("replies", lambda r: r["reply"]), "")).alias("loss"))
    )
    loss = F.coalesce("loss", F.lit(""))
    return read.join(trained, F.col("conv_id").eqNullSafe(F.col("__conv")), "left").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
