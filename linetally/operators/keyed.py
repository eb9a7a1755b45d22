"""Keyed reductions and unions over parsed customer and purchase rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, key: str, value: str, order: list[str]
) -> DataFrame:
    """One row per ``key`` holding the ``value`` of the row greatest in ``order``.

    ``max_by`` is a partial aggregate, so a key repeated on many lines is
    reduced inside each task before the shuffle.
    """
    return df.groupBy(key).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value)
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """``id, name``: per customer id the name on the valid line with the
    greatest ``(file_name, line_no)``; later files and lines win."""
    return last_per_key(customers, "id", "name", ["file_name", "line_no"])


def distinct_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each ``value`` once per ``key``; equal values under different keys stay."""
    return df.select(key, value).distinct()


def union_tagged(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack differently shaped inputs, adding ``tag`` with each row's source.

    Columns missing from a source are NULL; duplicates are kept.
    """
    tagged = [
        df.select(F.lit(tag).alias("tag"), *df.columns) for tag, df in sources.items()
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
