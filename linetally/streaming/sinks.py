"""Idempotent micro-batch sinks and readers for them.

``foreachBatch`` writes each micro-batch to its own folder
``<sink>/batch=<id>`` in overwrite mode.  If a batch is replayed after a
failure or restart, Spark hands the same rows with the same batch id, and
the rewrite leaves the same content: every row is published exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import hadoop_path


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch={batch_id:012d}"


def per_batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    return write


def read_appended(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows published to an append sink, or those of the batches before the one
    numbered ``before``, without the batch column; none if there are no such."""
    files, folder = hadoop_path(spark, sink)
    if not files.exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch long").parquet(sink)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def read_latest(
    spark: SparkSession, sink: str, schema: str, keys: list[str], values: list[str]
) -> DataFrame:
    """Latest published row per key of an update sink: the current result
    of an update-mode aggregation.  It reads the newest snapshot, if
    :func:`compact_latest` made one, and the batches after it."""
    return _latest(_published(spark, sink, schema), keys, values).drop("batch")


def compact_latest(
    spark: SparkSession, sink: str, schema: str, keys: list[str], values: list[str]
) -> None:
    """Store the latest row per key as a snapshot, so that readers need no
    older batch.  The newest batch may still be in writing and stays out, so
    this can run beside the stream; one such run at a time."""
    complete = _numbers(spark, sink, "batch=")[:-1]
    if not complete or complete[-1] in _numbers(spark, _snapshots(sink), "through="):
        return
    aside = f"{_snapshots(sink)}/_pending-{uuid.uuid4().hex}"
    rows = _published(spark, sink, schema).where(F.col("batch") <= complete[-1])
    _latest(rows, keys, values).write.parquet(aside)
    files, source = hadoop_path(spark, aside)
    if not files.rename(source, hadoop_path(spark, f"{_snapshots(sink)}/through={complete[-1]}")[1]):
        raise OSError(f"the snapshot of {sink} could not be put in place")


def _snapshots(sink: str) -> str:
    return f"{sink.rstrip('/')}/_snapshots"


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers, in order, of the subfolders named ``prefix`` and a number."""
    files, path = hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))


def _published(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows of the newest snapshot and of all later batches, with ``batch``."""
    reader = spark.read.schema(f"{schema}, batch long")
    snapshots = _numbers(spark, _snapshots(sink), "through=")
    if not snapshots:
        return reader.parquet(sink)
    later = [batch_folder(sink, n) for n in _numbers(spark, sink, "batch=") if n > snapshots[-1]]
    snapshot = reader.parquet(f"{_snapshots(sink)}/through={snapshots[-1]}")
    return snapshot.unionByName(reader.option("basePath", sink).parquet(*later))


def _latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("latest"), F.max("batch").alias("batch")
    )
    return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values], "batch")
