"""Intermediate results in the shared checkpoint folder, and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.session import work_dir

# Largest table, in bytes, that is sent whole to every executor.
BROADCAST_LIMIT = 32 * 1024 * 1024


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the session's checkpoint folder, so
    that later stages neither repeat its work nor depend on one executor."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def joinable(df: DataFrame, payload: Column | int = 0, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` stored, then marked for broadcast if it is small when measured.

    ``payload`` is the size in bytes of a row's arrays or strings; every
    column counts 8 bytes besides.  Beyond ``limit`` the join shuffles both
    sides; the result is the same."""
    kept = stored(df)
    fixed = F.lit(16 + 8 * len(df.columns))
    payload = F.lit(payload) if isinstance(payload, int) else F.coalesce(payload, F.lit(0))
    size = kept.agg(F.sum(fixed + payload)).first()[0] or 0
    return F.broadcast(kept) if size <= limit else kept
