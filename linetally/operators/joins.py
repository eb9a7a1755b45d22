"""Three ways to name purchases with their customer, and a size-checked lookup join.

All three join on the parsed integer id against a lookup with exactly one
row per id, so a sale never multiplies by repeated customer lines.

* :func:`join_distinct_sales`: reduce-side join of the distinct amounts of
  each customer; unknown customers get ``''``.
* :func:`join_sorted_sales`: sort-merge (secondary-sort) inner join of every
  purchase; memory stays bounded however large both sides are.
* :func:`join_broadcast_lookup`: map-side join against a small lookup;
  unknown customers get ``NotName``.

A side is broadcast only after its exact size has been measured against a
limit; beyond the limit the join falls back to a shuffle join, in which
adaptive execution splits a skewed (hot) customer's partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.keyed import distinct_per_key
from linetally.session import work_dir

# Largest lookup, in bytes of key and text payload, that is broadcast.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Per-row overhead assumed on top of the string bytes when sizing a lookup.
ROW_OVERHEAD_BYTES = 32


def measured_size(df: DataFrame) -> int:
    """Approximate in-memory bytes of ``df``: string bytes plus a fixed
    overhead per row and per non-string column.  Runs one aggregate."""
    parts = [F.count(F.lit(1)) * ROW_OVERHEAD_BYTES]
    for name, dtype in df.dtypes:
        if dtype == "string":
            parts.append(F.coalesce(F.sum(F.octet_length(F.col(name))), F.lit(0)))
        else:
            parts.append(F.count(F.lit(1)) * 8)
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    row = df.agg(total.alias("bytes")).first()
    return int(row["bytes"] or 0)


def kept(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` computed once and stored: in ``folder``, which the caller deletes after
    use, or as a checkpoint."""
    if folder is None:
        work_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    path = f"{folder}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def size_checked_broadcast(
    lookup: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT, folder: str | None = None
) -> DataFrame:
    """``lookup``, stored once (see :func:`kept`), and marked for
    broadcast if it measures at most ``limit`` bytes (otherwise the planner
    shuffles both sides of the join).

    Storing it first means the measurement and the join read the same rows
    without computing the lookup twice, and a streaming query that joins
    every micro-batch with it does not recompute it per batch.
    """
    stored = kept(lookup, folder)
    if measured_size(stored) <= limit:
        return F.broadcast(stored)
    return stored


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "left",
    limit: int = DEFAULT_BROADCAST_LIMIT,
    folder: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a one-row-per-key ``lookup``, broadcasting the lookup
    only when its measured size is within ``limit``."""
    return facts.join(size_checked_broadcast(lookup, limit, folder), key, how)


def join_distinct_sales(
    purchases: DataFrame,
    lookup: DataFrame,
    default: str = "",
    limit: int = DEFAULT_BROADCAST_LIMIT,
    folder: str | None = None,
) -> DataFrame:
    """``id, name, amount``: one row per distinct (id, amount); customers
    without purchases give no row."""
    amounts = distinct_per_key(purchases, "id", "amount")
    joined = lookup_join(amounts, lookup, "id", "left", limit, folder)
    return joined.select("id", F.coalesce("name", F.lit(default)).alias("name"), "amount")


def join_sorted_sales(purchases: DataFrame, lookup: DataFrame, folder: str | None = None) -> DataFrame:
    """``line_id, id, name, amount, amount_text``: every purchase of a known
    customer, joined by sort-merge so that neither side must fit in memory.

    The lookup is stored first: adaptive execution splits a hot customer's
    partition only if no aggregate stands between the join and its shuffle."""
    return purchases.join(kept(lookup, folder).hint("merge"), "id", "inner").select(
        "line_id", "id", "name", "amount", "amount_text"
    )


def join_broadcast_lookup(
    purchases: DataFrame,
    lookup: DataFrame,
    default: str = "NotName",
    limit: int = DEFAULT_BROADCAST_LIMIT,
    folder: str | None = None,
) -> DataFrame:
    """``line_id, id, name, amount``: every purchase with its customer name,
    ``default`` when the id has no customer."""
    joined = lookup_join(purchases, lookup, "id", "left", limit, folder)
    return joined.select(
        "line_id", "id", F.coalesce("name", F.lit(default)).alias("name"), "amount"
    )
