"""Continuously maintained counts over lines arriving in a folder.

Sources are folders where new Parquet files of stored lines land; each
trigger reads the files that arrived since the last one.  Counts are kept
in Spark's checkpointed state store and published in update mode through
an idempotent per-batch sink, so a query can be stopped and restarted on its
checkpoint without losing or double counting rows.

On large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so that state lives on local disk instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.access_log import client_key, utc_hour_start
from linetally.operators.counting import words
from linetally.plans.logs import timed_lines
from linetally.streaming.sinks import per_batch_writer

ACCESS_LINE_SCHEMA = (
    "line_id bigint, log_file string, byte_offset bigint, value string, arrived_at timestamp"
)
TEXT_LINE_SCHEMA = "line_id bigint, doc_path string, line_no int, value string"
STORED_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, value string"


def read_line_stream(
    spark: SparkSession, source: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of stored lines from Parquet files landing in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def client_count_updates(lines: DataFrame) -> DataFrame:
    """``client, cnt`` per client, for update-mode output."""
    return (
        lines.select(client_key(F.col("value")).alias("client"))
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_count_updates(lines: DataFrame) -> DataFrame:
    """``word, cnt`` per normalized word, for update-mode output."""
    return words(lines, []).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_client_count_updates(lines: DataFrame) -> DataFrame:
    """``hour, client, cnt`` per event hour with no lateness limit: a row
    arriving days late still updates its own hour.  State grows with the
    number of (hour, client) pairs, since no hour is ever closed."""
    timed = timed_lines(lines)
    return timed.groupBy(
        utc_hour_start(F.col("event_time")).alias("hour"), "client"
    ).agg(F.count(F.lit(1)).alias("cnt"))


def hourly_client_counts_final(lines: DataFrame, allowed_lateness: str) -> DataFrame:
    """``hour, client, cnt`` per event hour, emitted once when the watermark
    (latest event time seen minus ``allowed_lateness``) passes the hour's
    end; rows arriving later than that are dropped and state is freed."""
    timed = timed_lines(lines).withWatermark("event_time", allowed_lateness)
    hourly = timed.groupBy(F.window("event_time", "1 hour"), "client").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return hourly.select(F.col("window.start").alias("hour"), "client", "cnt")


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with the number of state partitions set for a new
    checkpoint (a restarted query keeps the number in its checkpoint).

    The state of an aggregation is split into ``spark.sql.shuffle.partitions``
    parts when its checkpoint is created, and never again, so that setting
    should suit the largest state to come.  ``state_partitions`` stands in for
    it; the session setting is restored once the query has started.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_update_query(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    name: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode into an idempotent per-batch sink."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(per_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, updates.sparkSession, state_partitions)


def start_append_query(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run an append-mode query into Spark's exactly-once Parquet file sink."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, rows.sparkSession, state_partitions)
