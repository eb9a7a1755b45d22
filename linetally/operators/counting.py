"""Counting operators: words in text and requests per client.

Each count is a ``groupBy(...).count()``; Spark adds the partial (map-side)
aggregate before the shuffle by itself, so a hot key such as a very frequent
word or one busy client is collapsed inside each task and never sends more
than one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.access_log import client_key
from linetally.functions.text import normalize_word, token_array


def with_client(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``client``: the text before the first space of each log line."""
    return lines.withColumn("client", client_key(F.col(value)))


def client_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``client, cnt``: number of log lines per client, malformed lines included."""
    return (
        lines.select(client_key(F.col(value)).alias("client"))
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def tokens(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``token``.

    Blank lines give no rows.
    """
    exploded = lines.select(
        *keep, F.posexplode(token_array(F.col(value))).alias("pos0", "token")
    )
    return exploded.select(
        *keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token"
    )


def words(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """One row per token with its normalized ``word`` instead of the token."""
    return lines.select(
        *keep, F.explode(token_array(F.col(value))).alias("token")
    ).select(*keep, normalize_word(F.col("token")).alias("word"))


def positioned_words(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Like :func:`tokens`, with the normalized ``word`` in place of ``token``."""
    return tokens(lines, keep, value).select(
        *keep, "pos", normalize_word(F.col("token")).alias("word")
    )


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, cnt``: occurrences of each normalized word."""
    return words(lines, [], value).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
